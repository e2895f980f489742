-- with: artist, area
SELECT area_name AS start_city, count(*) AS num_artists
FROM artist JOIN area ON area.area_id = begin_area_id
WHERE area_type = 3
GROUP BY area_name
ORDER BY num_artists DESC, start_city NULLS FIRST
LIMIT 10
