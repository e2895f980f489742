-- with: json_files, delivered
WITH docs AS (SELECT * FROM delivered JOIN json_files USING (feed, file_name)
              WHERE accepted AND trusted),
labels AS (SELECT * FROM docs WHERE feed = 'label_json'),
members AS (SELECT *, unnest(bands) AS band FROM docs WHERE feed = 'artist_json'),
bands AS (SELECT DISTINCT band ->> '$.Val', (band ->> '$.Zid')::BIGINT AS id FROM members),
stubs AS (
    SELECT DISTINCT par_id, par_name FROM labels child
    WHERE par_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels WHERE id = child.par_id))
SELECT 'artist' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM members
UNION ALL SELECT 'band', count(*), count(DISTINCT id) FROM bands
UNION ALL SELECT 'artist_url', count(*), count(DISTINCT id) FROM members, range(n_urls)
UNION ALL SELECT 'aliases', count(*), count(DISTINCT id) FROM members, range(n_aliases)
UNION ALL SELECT 'variations', count(*), count(DISTINCT id) FROM members, range(n_variations)
UNION ALL SELECT 'label', count(*), count(DISTINCT id) FROM labels
UNION ALL SELECT 'label_url', count(*), count(DISTINCT id) FROM labels, range(n_urls)
UNION ALL SELECT 'label_final', count(*) + (SELECT count(*) FROM stubs),
                 count(DISTINCT id) + (SELECT count(*) FROM stubs) FROM labels
