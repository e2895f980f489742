-- with: memberships, artist
SELECT count(*) AS n_artists, count(*) FILTER (is_band) AS n_bands,
       count(DISTINCT artist_name) FILTER (is_band) AS n_band_names
FROM (SELECT artist_name, artist_name IN (SELECT band.val FROM memberships) AS is_band FROM artist)
