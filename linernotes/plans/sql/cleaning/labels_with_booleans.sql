-- with: label_booleans
SELECT * FROM label_booleans
