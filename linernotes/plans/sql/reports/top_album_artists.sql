-- with: release_group, artist
SELECT artist_id, artist_name, count(*) AS num_albums
FROM artist JOIN release_group USING (artist_id)
WHERE rel_gr_type = 1 AND artist_id NOT IN (1, 97546, 105725)
GROUP BY artist_id, artist_name
ORDER BY num_albums DESC, artist_id
LIMIT 10
