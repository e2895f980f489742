-- with: label, label_rows, label_urls
WITH RECURSIVE marks AS (
    SELECT {source: 'flat', id: label_id} AS record, 'name' AS kind, label_name AS mark FROM label
    UNION SELECT {source: 'nested', id: label_id}, 'name', label_name FROM label_rows
    WHERE label_id IS NOT NULL
    UNION SELECT {source: 'nested', id: label_id}, 'url', url FROM label_urls
    WHERE label_id IS NOT NULL),
links AS (SELECT a.record AS one, b.record AS other FROM marks a JOIN marks b USING (kind, mark)
          WHERE mark <> ''),
reachable AS (
    SELECT record, record AS reached FROM marks
    UNION
    SELECT record, other FROM reachable JOIN links ON one = reached)
SELECT record.source AS source, record.id AS label_id, min(reached).source AS cluster_source,
       min(reached).id AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY record
