-- with: missing_parents
SELECT (SELECT coalesce(max(label_id), 0) FROM label_rows)
           + row_number() OVER (ORDER BY old_id NULLS FIRST, par_name) AS new_id, *
FROM missing_parents
