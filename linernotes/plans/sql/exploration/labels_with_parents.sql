-- with: label_rows
SELECT DISTINCT child.par_id, child.label_id, child.par_name, parent.label_name AS own_name
FROM label_rows child LEFT JOIN label_rows parent ON parent.label_id = child.par_id
