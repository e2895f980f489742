-- with: start_cities
SELECT * FROM start_cities ORDER BY num_artists DESC, start_city NULLS FIRST
