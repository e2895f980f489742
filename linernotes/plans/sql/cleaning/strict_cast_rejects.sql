WITH staged AS (
    SELECT 'area' AS table_name, area_id AS id, * EXCLUDE (area_id) FROM flat_area
    UNION ALL BY NAME SELECT 'artist' AS table_name, artist_id AS id, * FROM flat_artist
    UNION ALL BY NAME SELECT 'label' AS table_name, label_id AS id, * FROM flat_label
    UNION ALL BY NAME SELECT 'place' AS table_name, place_id AS id, * FROM flat_place
    UNION ALL BY NAME SELECT 'recording' AS table_name, rec_id AS id, * FROM flat_recording
    UNION ALL BY NAME SELECT 'release' AS table_name, rel_id AS id, * FROM flat_release
    UNION ALL BY NAME SELECT 'release_group' AS table_name, rel_gr_id AS id, *
    FROM flat_release_group)
SELECT table_name, column_name, bad_text, count(*) AS n_rows, min(id) AS first_id
FROM staged UNPIVOT (bad_text FOR column_name IN (
    begin_year, begin_month, begin_day, end_year, end_month, end_day, area_type, artist_type,
    area_id, gender, begin_area_id, end_area_id, label_code, label_type, label_area_id, place_type,
    length, status, packaging, language, script, quality, rel_gr_type))
WHERE bad_text NOT IN ('', '\N')
  AND TRY_CAST(regexp_extract(bad_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$',
          1) AS BIGINT) IS NULL
GROUP BY table_name, column_name, bad_text
