-- with: dump_lines
WITH widths AS (
    SELECT feed, len(fields) AS width FROM dump_lines GROUP BY feed, width
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, width DESC) = 1),
cells AS (
    SELECT feed, unnest(range(width)) AS field_no, unnest(fields) AS cell
    FROM dump_lines JOIN widths USING (feed) WHERE len(fields) = width),
counts AS (
    SELECT feed, field_no, count(cell) AS n_filled,
           count(TRY_CAST(regexp_extract(
               cell, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)) AS n_integers
    FROM cells GROUP BY feed, field_no)
SELECT feed, field_no,
       if(n_filled > 0 AND n_filled = n_integers, 'int64',
          'string') || '_field_' || field_no AS column_name,
       n_filled, n_integers
FROM counts
