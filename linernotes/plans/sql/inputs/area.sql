SELECT area_id,
       nullif(area_name, '\N') AS area_name,
       TRY_CAST(regexp_extract(
           COLUMNS('^(area_type|(?:begin|end)_(?:year|month|day))$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1",
       CASE WHEN ended IN ('t', 'True') THEN true
            WHEN ended IN ('f', 'False') THEN false END AS ended
FROM flat_area
