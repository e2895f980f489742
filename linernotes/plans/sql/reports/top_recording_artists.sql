-- with: most_recorded
SELECT * FROM most_recorded ORDER BY num_recs DESC, artist_id
