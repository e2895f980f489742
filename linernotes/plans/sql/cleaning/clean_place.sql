-- with: place
SELECT place_id, place_name, place_type, address, area_id, coordinates, comment,
       begin_year, begin_month, begin_day, end_year, end_month, end_day, ended
FROM place
