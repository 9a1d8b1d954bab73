-- Closed trips of districts starting 9101: order code and close time.
SELECT orderCode, ctTime FROM trip_orders WHERE status = '9' AND starts_with(adcode, '9101')
