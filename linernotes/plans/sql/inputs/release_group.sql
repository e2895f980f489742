SELECT rel_gr_id, artist_id,
       nullif(rel_gr_name, '\N') AS rel_gr_name,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^(rel_gr_type)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1"
FROM flat_release_group
