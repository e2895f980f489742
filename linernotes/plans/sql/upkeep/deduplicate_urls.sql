-- with: url
SELECT DISTINCT url_id, link FROM url
