-- with: label_rows, sublabel
WITH listed AS (SELECT origin_label_id AS parent_id, sub_id AS child_id FROM sublabel),
pointed AS (SELECT par_id AS parent_id, label_id AS child_id FROM label_rows)
SELECT *
FROM (SELECT *, 'parent' AS stated_by,
             EXISTS (FROM label_rows WHERE label_id = child_id) AS other_exists
      FROM (FROM listed EXCEPT FROM pointed)
      UNION ALL
      SELECT *, 'child', EXISTS (FROM label_rows WHERE label_id = parent_id)
      FROM (FROM pointed EXCEPT FROM listed))
WHERE parent_id IS NOT NULL AND child_id IS NOT NULL
