-- with: url_links
SELECT count(*) AS n_links FROM url_links
