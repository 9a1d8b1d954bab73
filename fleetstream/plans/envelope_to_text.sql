-- Every ping message with topic, key and value as UTF-8 text and the record timestamp.
SELECT topic, decode(key) AS key, decode(value) AS value, "timestamp" FROM ping_messages
