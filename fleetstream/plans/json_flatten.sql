-- Every geocoder reply flattened to one row per leaf, key as the '_'-joined path.
SELECT reply_id AS id,
       replace(regexp_replace(regexp_replace(t.fullkey, '\[([0-9]+)\]', '.\1', 'g'), '^\$\.?', ''), '.', '_') AS key,
       CASE WHEN t.type = 'NULL' THEN NULL WHEN t.type = 'VARCHAR' THEN t.value ->> '$' ELSE t.value::VARCHAR END AS value
FROM geocoder_replies g, json_tree(g.body) t
WHERE json_valid(g.body) AND t.type NOT IN ('OBJECT', 'ARRAY')
