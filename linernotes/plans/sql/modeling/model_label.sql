-- with: label_rows
SELECT * FROM label_rows
