SELECT rec_id, artist_id, last_up,
       nullif(rec_name, '\N') AS rec_name,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^(length)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1"
FROM flat_recording
