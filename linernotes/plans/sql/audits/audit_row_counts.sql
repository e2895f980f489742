-- with: entity_names, entity_ids, list_names
SELECT table_name, count(id) AS n_rows FROM entity_names LEFT JOIN entity_ids USING (table_name)
GROUP BY ALL
UNION ALL SELECT list_name, count(code) FROM list_names LEFT JOIN flat_lookup USING (list_name)
GROUP BY ALL
UNION ALL SELECT 'nested_artist', count(*) FROM nested_artist
UNION ALL SELECT 'nested_label', count(*) FROM nested_label
