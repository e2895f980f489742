-- with: artist_classes, label_classes, url_links
WITH categories AS (
    SELECT 'v_classified_artists' AS view_name,
           unnest(['Flat Artists Only', 'Nested Artists Only', 'Shared Artists',
                   'Total']) AS category
    UNION ALL
    SELECT 'v_classified_labels',
           unnest(['Flat Labels Only', 'Nested Labels Only', 'Shared Labels', 'Total'])
    UNION ALL
    SELECT 'v_shared_urls', unnest(['Artist', 'Label', 'Total'])),
shown AS (
    SELECT 'v_classified_artists' AS view_name, domain FROM artist_classes
    UNION ALL SELECT 'v_classified_labels', domain FROM label_classes
    UNION ALL SELECT 'v_shared_urls', url_type FROM url_links)
SELECT view_name, category, count(domain) FILTER (category IN (domain, 'Total')) AS n_rows
FROM categories LEFT JOIN shown USING (view_name)
GROUP BY view_name, category
