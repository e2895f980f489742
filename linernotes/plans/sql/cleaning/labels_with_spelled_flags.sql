-- with: label_nulls
SELECT * REPLACE (CASE ended WHEN 't' THEN 'True' WHEN 'f' THEN 'False' ELSE ended END AS ended)
FROM label_nulls
