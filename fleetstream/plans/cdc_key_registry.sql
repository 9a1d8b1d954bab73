-- Table to key-column registry: filled rows only, pid trimmed, smallest pid per table.
SELECT db_mysql || '.' || table_mysql AS db_table, min(trim(pid)) AS pid
FROM key_registry
WHERE length(trim(db_mysql)) > 0 AND length(trim(table_mysql)) > 0 AND length(trim(pid)) > 0
GROUP BY 1
