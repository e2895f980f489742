-- with: place, positions
SELECT place_id, place_name, latitude, longitude,
       CASE WHEN begin_year BETWEEN 1000 AND 9999
            THEN try(make_date(begin_year, begin_month, begin_day)) END AS begin_date
FROM place LEFT JOIN positions USING (place_id)
