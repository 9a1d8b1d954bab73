-- Change entries and changed rows per table and event type over row-data entries.
SELECT schema_name, table_name, event_type, count(*) AS entries, sum(coalesce(len(rows), 0))::BIGINT AS row_count
FROM (SELECT DISTINCT ON (log_file, log_offset) * FROM change_events WHERE entry_type = 'ROWDATA')
GROUP BY ALL
