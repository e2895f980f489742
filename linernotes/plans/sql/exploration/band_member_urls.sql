-- with: artist_urls
SELECT band_name, artist_id AS member_id, url FROM artist_urls
