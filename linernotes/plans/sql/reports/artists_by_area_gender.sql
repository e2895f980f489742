-- with: artist, area, codes
SELECT artist_id, artist_name, code AS gender_id, name AS gender_type
FROM artist JOIN area USING (area_id) JOIN codes ON list_name = 'gender' AND code = gender
WHERE gender = 2 AND area_name = 'Canada'
ORDER BY artist_id
