SELECT artist_id,
       nullif(artist_name, '\N') AS artist_name,
       nullif(sort_name, '\N') AS sort_name,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^((?:begin|end)_(?:year|month|day)|artist_type|gender|.*area_id)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1",
       CASE WHEN ended IN ('t', 'True') THEN true
            WHEN ended IN ('f', 'False') THEN false END AS ended
FROM flat_artist
