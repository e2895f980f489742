-- with: artist, area
SELECT artist_id AS id, artist_name AS name, artist.begin_year AS begin_date,
       artist.end_year AS end_date, area_name AS place
FROM artist JOIN area USING (area_id)
WHERE area_id = 13
ORDER BY try(end_date - begin_date) DESC NULLS LAST, id
LIMIT 12
