-- with: label, place
SELECT area_id AS p_area, place_name, label_area_id AS l_area, label_name,
       label.comment AS l_comment
FROM label LEFT JOIN place ON area_id = label_area_id
WHERE label.comment IS NOT NULL
