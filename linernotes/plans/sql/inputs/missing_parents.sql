-- with: label_rows
SELECT par_id AS old_id, par_name, count(*) AS n_children
FROM label_rows child
WHERE par_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM label_rows WHERE label_id = child.par_id)
GROUP BY par_id, par_name
