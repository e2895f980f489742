-- with: url, artist_docs, label_docs
WITH claims AS (
    SELECT 'Artist' AS kind, id.val AS id, name.val AS name, doc_no, unnest(urls.url) AS address
    FROM artist_docs
    UNION ALL
    SELECT 'Label', id.val, name.val, doc_no, unnest(urls.url) FROM label_docs)
SELECT url_id, link,
       count(DISTINCT id) FILTER (kind = 'Artist') AS n_artists,
       count(DISTINCT id) FILTER (kind = 'Label') AS n_labels,
       if(n_artists + n_labels = 1, min(kind), NULL) AS owner_type,
       if(n_artists + n_labels = 1, min(id), NULL) AS owner_id,
       if(n_artists + n_labels = 1, arg_max_null(name, doc_no), NULL) AS owner_name
FROM url LEFT JOIN (FROM claims WHERE id IS NOT NULL) ON address.val = link
GROUP BY url_id, link
