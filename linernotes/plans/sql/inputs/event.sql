-- with: staged_event
SELECT event_id,
       nullif(event_name, '\N') AS event_name,
       nullif(start_time, '\N') AS start_time,
       nullif(setlist, '\N') AS setlist,
       nullif(comment, '\N') AS comment,
       TRY_CAST(regexp_extract(
           COLUMNS('^((?:begin|end)_(?:year|month|day)|event_type)$'),
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS "\1",
       CASE WHEN cancelled IN ('t', 'True') THEN true
            WHEN cancelled IN ('f', 'False') THEN false END AS cancelled
FROM staged_event
