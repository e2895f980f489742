-- with: recording
SELECT rec_id, rec_name, artist_id, length, comment FROM recording
