-- with: label, artist
SELECT label_id, label_name, artist_id FROM label
JOIN artist ON label_name IN (artist_name, sort_name)
