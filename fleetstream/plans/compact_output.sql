-- The ping message table, every row, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM ping_messages
