-- with: label_rows
SELECT max(label_id) AS max_id FROM label_rows
