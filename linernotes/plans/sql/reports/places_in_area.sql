-- with: place, area
SELECT area_id AS a_id, area_name AS area, place_id AS p_id, place_name AS place, address
FROM place JOIN area USING (area_id)
WHERE area_id = 222
ORDER BY address DESC NULLS LAST, p_id
LIMIT 12
