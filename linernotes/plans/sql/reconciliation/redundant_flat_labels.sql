-- with: label, label_rows
SELECT label_name, count(*) AS n_flat_ids, min(label_id) AS first_label_id,
       (SELECT count(DISTINCT label_id) FROM label_rows
        WHERE label_name = label.label_name) AS n_nested_ids
FROM label
WHERE label_name IS NOT NULL
GROUP BY label_name
HAVING n_flat_ids > 1
