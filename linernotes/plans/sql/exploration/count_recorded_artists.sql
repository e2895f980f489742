SELECT count(DISTINCT artist_id) AS n_artists FROM flat_recording
