-- with: area, codes
SELECT name AS type_name, area_id, area_name
FROM area RIGHT JOIN codes ON code = area_type
WHERE list_name = 'area_type'
