-- with: ancestry
SELECT node AS label_id, root_id, root_name, depth, root_id IS NULL AS reaches_cycle
FROM ownership
LEFT JOIN (SELECT ancestry.node, ancestor AS root_id, name AS root_name, steps AS depth
           FROM ancestry JOIN ownership ON ownership.node = ancestor
           WHERE parent IS NULL) USING (node)
