-- with: label
SELECT label_id, label_name,
       row_number() OVER (ORDER BY label_name NULLS FIRST, label_id) AS entry_no
FROM label
