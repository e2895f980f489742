-- with: artist_docs
WITH RECURSIVE listed AS (
    SELECT id.val AS one, unnest(list_transform(aliases.name, lambda alias: alias.zid)) AS other
    FROM artist_docs WHERE id.val IS NOT NULL),
links AS (
    SELECT one, other FROM listed WHERE other IS NOT NULL
    UNION SELECT other, one FROM listed WHERE other IS NOT NULL
    UNION SELECT id.val, id.val FROM artist_docs WHERE id.val IS NOT NULL),
reachable AS (
    SELECT one AS artist_id, one AS reached FROM links
    UNION
    SELECT artist_id, other FROM reachable JOIN links ON one = reached)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable
GROUP BY artist_id
