-- with: label_nulls
SELECT * FROM label_nulls
