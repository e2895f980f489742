-- with: staged_work
SELECT work_id,
       nullif(work_name, '\N') AS work_name,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^(work_type)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1"
FROM staged_work
