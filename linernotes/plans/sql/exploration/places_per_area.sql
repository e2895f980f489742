-- with: place, area
SELECT area_id, area_name, count(*) AS n_places FROM area JOIN place USING (area_id) GROUP BY ALL
