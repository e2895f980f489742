-- with: gender_counts, start_cities, most_recorded
SELECT 'v_artist_genders' AS view_name, type AS caption, counts AS n FROM gender_counts
UNION ALL SELECT 'v_ten_artist_cities', start_city, num_artists FROM start_cities
UNION ALL SELECT 'v_most_recording_artists', artist_name, num_recs FROM most_recorded
