-- with: artist_docs, label_docs
SELECT 'artist' AS kind, doc_no, id.val AS id, name.val AS name, data_quality.val AS data_quality
FROM artist_docs
UNION ALL
SELECT 'label', doc_no, id.val, name.val, data_quality.val FROM label_docs
