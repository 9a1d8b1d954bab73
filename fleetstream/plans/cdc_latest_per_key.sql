-- The last change per table and key by log position.
WITH norm AS (
    SELECT schema_name || '.' || table_name || '_' || id AS row_key, db_table, log_opt, id, log_file, log_offset,
           row_index::INTEGER AS row_index,
           to_json(map_from_entries(list_concat(
               list_transform(list_filter(image, lambda c: c.name NOT IN ('log_opt', 'db_table', 'id')
                   AND NOT (NOT coalesce(c.is_null, false) AND lower(c.mysql_type) LIKE 'datetime%'
                            AND coalesce(c.value, '') = '')),
                   lambda c: {'k': c.name, 'v': CASE WHEN coalesce(c.is_null, false) THEN 'null'::JSON
                       WHEN lower(c.mysql_type) LIKE 'datetime%'
                       THEN (epoch_us(try_strptime(c.value, '%Y-%m-%d %H:%M:%S')) // 1000)::VARCHAR::JSON
                       ELSE to_json(c.value) END}),
               [{'k': 'log_opt', 'v': to_json(log_opt)}, {'k': 'db_table', 'v': to_json(db_table)},
                {'k': 'id', 'v': to_json(id)}]))) AS datas
    FROM (
        SELECT *, CASE WHEN len(list_filter(image, lambda c: coalesce(c.is_key, false))) > 0
                  THEN array_to_string(list_transform(list_filter(image, lambda c: coalesce(c.is_key, false)),
                                                      lambda c: coalesce(c.value, '')), '_') END AS id
        FROM (
            SELECT schema_name, table_name, schema_name || '.' || table_name AS db_table, event_type AS log_opt,
                   log_file, log_offset, row_index,
                   CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END AS image
            FROM (SELECT *, unnest(rows) AS r, generate_subscripts(rows, 1) - 1 AS row_index
                  FROM (SELECT DISTINCT ON (log_file, log_offset) * FROM change_events
                        WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')))))
    WHERE id IS NOT NULL
)
SELECT DISTINCT ON (row_key) * FROM norm ORDER BY row_key, log_file DESC, log_offset DESC, row_index DESC
