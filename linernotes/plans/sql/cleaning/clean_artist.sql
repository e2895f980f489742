-- with: artist
SELECT artist_id, artist_name, sort_name,
       begin_year, begin_month, begin_day, end_year, end_month, end_day,
       artist_type, area_id, gender, comment, ended, begin_area_id, end_area_id
FROM artist
