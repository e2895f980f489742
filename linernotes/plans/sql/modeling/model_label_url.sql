-- with: label_urls
SELECT md5(concat_ws('/', 'label_url', doc_no, url_no))::UUID::VARCHAR AS uuid, label_id, url
FROM label_urls
