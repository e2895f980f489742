SELECT 'artist' AS table_name, count(*) AS n_rows FROM nested_artist
UNION ALL SELECT 'label', count(*) FROM nested_label
