-- with: artist, recording
SELECT artist_id AS art_id, artist_name AS name, begin_year AS begin_date, rec_name AS recording,
       rec_id AS id
FROM artist JOIN recording USING (artist_id)
WHERE begin_year > 2000
ORDER BY id, art_id, rec_name NULLS FIRST
LIMIT 12
