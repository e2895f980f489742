-- with: url_links
SELECT * FROM url_links
