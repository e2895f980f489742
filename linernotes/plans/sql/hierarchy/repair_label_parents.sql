-- with: minted
SELECT child.* REPLACE (coalesce(new_id, par_id) AS par_id), false AS is_stub
FROM label_rows child
LEFT JOIN minted ON minted.par_name = child.par_name AND old_id IS NOT DISTINCT FROM par_id
UNION ALL BY NAME
SELECT new_id AS label_id, par_name AS label_name, true AS is_stub FROM minted
