-- with: ownership
WITH RECURSIVE walk AS (
    SELECT node, node AS ancestor, [node] AS seen FROM ownership
    UNION ALL
    SELECT walk.node, above.parent, list_append(seen, above.parent)
    FROM walk JOIN ownership above ON above.node = walk.ancestor
    WHERE NOT list_contains(seen, above.parent))
SELECT node, ancestor, len(seen) - 1 AS steps FROM walk
