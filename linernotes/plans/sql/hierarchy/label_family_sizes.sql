-- with: ancestry
SELECT ancestor AS label_id, count(*) FILTER (steps = 1) AS n_children,
       count(*) FILTER (steps > 0) AS n_descendants, max(steps) AS n_levels
FROM ancestry
GROUP BY ancestor
