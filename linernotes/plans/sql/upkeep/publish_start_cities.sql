-- with: start_cities
SELECT * FROM start_cities
