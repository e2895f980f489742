-- with: json_files, delivered
WITH docs AS (SELECT * FROM delivered JOIN json_files USING (feed, file_name)
              WHERE accepted AND trusted),
labels AS (SELECT * FROM docs WHERE feed = 'label_json'),
members AS (
    SELECT *, band ->> '$.Val' AS band_name, (band ->> '$.Zid')::BIGINT AS band_id
    FROM (SELECT *, unnest(bands) AS band FROM docs WHERE feed = 'artist_json')),
stubs AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM labels)
              + row_number() OVER (ORDER BY old_id NULLS FIRST, old_name) AS new_id
    FROM (SELECT DISTINCT par_id AS old_id, par_name AS old_name FROM labels child
          WHERE par_name IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM labels WHERE id = child.par_id))),
repaired AS (
    SELECT id, coalesce(new_id, par_id) AS par_id
    FROM labels LEFT JOIN stubs ON old_name = par_name AND old_id IS NOT DISTINCT FROM par_id
    UNION ALL SELECT new_id, NULL FROM stubs),
generated AS (
    SELECT 'artist' AS table_name, count(*) AS n_rows FROM members
    UNION ALL SELECT 'artist_url', count(*) FROM members, range(n_urls)
    UNION ALL SELECT 'aliases', count(*) FROM members, range(n_aliases)
    UNION ALL SELECT 'variations', count(*) FROM members, range(n_variations)
    UNION ALL SELECT 'label_url', count(*) FROM labels, range(n_urls)),
checks (table_name, column_name, parent, n_rows, n_filled, n_violations) AS (
    SELECT table_name, 'uuid', NULL, n_rows, n_rows, 0 FROM generated
    UNION ALL SELECT 'band', 'id', NULL, count(*), count(id), count(*) - count(DISTINCT id)
    FROM (SELECT DISTINCT band_name, band_id AS id FROM members)
    UNION ALL SELECT 'label', 'label_id', NULL, count(*), count(id), count(*) - count(DISTINCT id)
    FROM labels
    UNION ALL SELECT 'label_final', 'label_id', NULL, count(*), count(id),
                     count(*) - count(DISTINCT id) FROM repaired
    UNION ALL SELECT 'artist_url', 'artist_id', 'artist', count(*), count(id),
                     count(id) - count(*) FILTER (id IN (SELECT id FROM members))
    FROM members, range(n_urls)
    UNION ALL SELECT 'artist', 'band_id', 'band', count(*), count(band_id),
                     count(band_id) - count(*) FILTER (band_id IN (SELECT band_id FROM members))
    FROM members
    UNION ALL SELECT 'label', 'par_id', 'label', count(*), count(par_id),
                     count(par_id) - count(*) FILTER (par_id IN (SELECT id FROM labels))
    FROM labels
    UNION ALL SELECT 'label_final', 'par_id', 'label_final', count(*), count(par_id),
                     count(par_id) - count(*) FILTER (par_id IN (SELECT id FROM repaired))
    FROM repaired
    UNION ALL SELECT 'label_url', 'label_id', 'label_final', count(*), count(id),
                     count(id) - count(*) FILTER (id IN (SELECT id FROM repaired))
    FROM labels, range(n_urls))
SELECT table_name, column_name, if(parent IS NULL, 'primary', 'foreign') AS kind, parent, n_rows,
       n_rows - n_filled AS n_null, n_violations, n_violations = 0 AS passed
FROM checks
