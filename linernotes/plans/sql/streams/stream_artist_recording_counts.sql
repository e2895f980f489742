-- with: artist
SELECT artist_id, artist_name, count(DISTINCT rec_id) AS num_recs
FROM artist JOIN flat_recording USING (artist_id)
WHERE artist_id NOT IN (97546, 105725)
GROUP BY artist_id, artist_name
