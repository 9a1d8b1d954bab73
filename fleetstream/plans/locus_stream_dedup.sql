-- One envelope row per (topic, partition, offset).
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM ping_messages
