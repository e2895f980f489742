-- with: label_rows, sublabel
SELECT label_id, label_name
FROM label_rows
WHERE label_id NOT IN (SELECT sub_id FROM sublabel WHERE sub_id IS NOT NULL)
