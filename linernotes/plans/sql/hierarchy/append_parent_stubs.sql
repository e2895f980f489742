-- with: minted
SELECT *, false AS is_stub FROM label_rows
UNION ALL BY NAME
SELECT new_id AS label_id, par_name AS label_name, true AS is_stub FROM minted
