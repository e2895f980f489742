-- with: label_docs
SELECT doc_no, url_no, id.val AS label_id, address.val AS url
FROM (SELECT *, unnest(urls.url) AS address, unnest(range(len(urls.url))) AS url_no FROM label_docs)
