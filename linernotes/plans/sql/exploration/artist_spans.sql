-- with: artist
SELECT artist_id, try(end_year - begin_year) AS n_years FROM artist
