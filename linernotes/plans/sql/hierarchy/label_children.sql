-- with: label_rows
SELECT DISTINCT parent.label_id AS parent_id, parent.label_name AS parent_name,
       child.label_id AS child_id, child.label_name AS child_name
FROM label_rows child JOIN label_rows parent ON parent.label_id = child.par_id
