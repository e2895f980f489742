SELECT label_id,
       nullif(label_name, '\N') AS label_name,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^((?:begin|end)_(?:year|month|day)|label_code|label_type|label_area_id)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1",
       CASE WHEN ended IN ('t', 'True') THEN true
            WHEN ended IN ('f', 'False') THEN false END AS ended
FROM flat_label
