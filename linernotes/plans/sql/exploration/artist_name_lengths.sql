-- with: artist
SELECT length(artist_name) AS n_characters, count(*) AS n_artists FROM artist GROUP BY n_characters
