-- with: label
SELECT label_id, flat_label.label_code AS code_text, label.label_code AS code
FROM flat_label JOIN label USING (label_id)
