-- with: artist
SELECT artist_id, artist_name FROM artist WHERE artist_id IN (SELECT artist_id FROM flat_release)
