-- Trip orders reshaped to orderCode, begin_time, distance_km and a null note.
SELECT orderCode, begin_time, distance_km, NULL::VARCHAR AS note FROM trip_orders
