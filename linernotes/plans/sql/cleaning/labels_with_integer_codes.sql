-- with: label_booleans, label
SELECT text.* REPLACE (label.label_code AS label_code, label.label_type AS label_type,
                       label.label_area_id AS label_area_id)
FROM label_booleans text JOIN label ON label.label_id = text.label_id
