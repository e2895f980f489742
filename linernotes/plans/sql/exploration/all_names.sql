-- with: artist, label, place
SELECT 'artist' AS entity, artist_id AS id, artist_name AS name FROM artist
UNION ALL SELECT 'label', label_id, label_name FROM label
UNION ALL SELECT 'place', place_id, place_name FROM place
