-- with: artist, codes
SELECT count(*) AS counts, name AS type
FROM artist JOIN codes ON list_name = 'gender' AND code = gender
GROUP BY code, name
UNION ALL
SELECT count(*), 'nulls' FROM artist WHERE gender IS NULL
