-- with: area
SELECT area_id, area_name, area_type,
       begin_year, begin_month, begin_day, end_year, end_month, end_day, ended
FROM area
