SELECT place_id,
       nullif(place_name, '\N') AS place_name,
       nullif(address, '\N') AS address,
       nullif(coordinates, '\N') AS coordinates,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^(place_type|area_id|(?:begin|end)_(?:year|month|day))$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1",
       CASE WHEN ended IN ('t', 'True') THEN true
            WHEN ended IN ('f', 'False') THEN false END AS ended
FROM flat_place
