SELECT rel_id, artist_id, rel_group,
       nullif(rel_name, '\N') AS rel_name,
       nullif(barcode, '\N') AS barcode,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^(status|packaging|language|script|quality)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1"
FROM flat_release
