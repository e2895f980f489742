-- with: label
SELECT label_id, label_name, begin_year, begin_month, begin_day, end_year, end_month, end_day,
       label_code, label_type, label_area_id, comment, ended
FROM label
