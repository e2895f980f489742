-- with: artist, area
SELECT artist_id, artist_name, area_name FROM artist LEFT JOIN area USING (area_id)
