-- with: dates
WITH each_date AS (
    SELECT entity, 'begin_date' AS date_column, begin_date AS assembled, begin_date,
           [begin_year, begin_month, begin_day] AS parts
    FROM dates
    UNION ALL
    SELECT entity, 'end_date', end_date, begin_date, [end_year, end_month, end_day] FROM dates)
SELECT entity, date_column,
       CASE WHEN list_count(parts) = 0 THEN 'missing'
            WHEN list_count(parts) < 3 THEN 'partial'
            WHEN assembled IS NULL THEN 'impossible'
            WHEN assembled < begin_date THEN 'before_begin'
            WHEN parts[1] < 100 THEN 'century_restored'
            ELSE 'sound' END AS verdict,
       count(*) AS n_rows
FROM each_date
GROUP BY ALL
