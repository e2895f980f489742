-- with: url
SELECT url_id, link FROM url
