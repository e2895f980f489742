-- with: artist, recording
SELECT artist_id, artist_name, count(*) AS num_recs
FROM artist JOIN recording USING (artist_id)
WHERE artist_id NOT IN (97546, 105725)
GROUP BY artist_id, artist_name
ORDER BY num_recs DESC, artist_id
LIMIT 10
