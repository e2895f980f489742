-- with: release, codes
SELECT name AS release_language, count(*) AS num_rels, count(*) > 10000 AS widely_used
FROM release JOIN codes ON list_name = 'language' AND code = language
GROUP BY name
ORDER BY num_rels DESC, release_language NULLS FIRST
