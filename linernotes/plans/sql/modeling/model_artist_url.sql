-- with: artist_urls
SELECT md5(concat_ws('/', 'artist_url', doc_no, band_no, url_no))::UUID::VARCHAR AS uuid,
       group_id, artist_id, url
FROM artist_urls
