-- with: label, label_rows, label_urls, url
SELECT DISTINCT label.label_id, label_name, label_rows.label_id AS nested_id, url_id, link AS url
FROM label
JOIN label_rows USING (label_name)
JOIN label_urls ON label_urls.label_id = label_rows.label_id
JOIN url ON link = label_urls.url
