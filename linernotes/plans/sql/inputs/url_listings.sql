-- with: artist_urls, label_urls
SELECT url, artist_id AS nested_id, 'Artist' AS url_type FROM artist_urls
UNION ALL
SELECT url, label_id, 'Label' FROM label_urls
