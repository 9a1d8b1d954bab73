-- Envelope rows of topic fleet-locus, copies included.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM ping_messages WHERE topic = 'fleet-locus'
