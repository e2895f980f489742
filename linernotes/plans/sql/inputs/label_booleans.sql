-- with: label_nulls
SELECT * REPLACE (CASE WHEN ended IN ('t', 'True') THEN true
                       WHEN ended IN ('f', 'False') THEN false END AS ended)
FROM label_nulls
