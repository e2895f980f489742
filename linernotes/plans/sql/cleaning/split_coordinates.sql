-- with: positions
SELECT place_id, latitude, longitude FROM flat_place LEFT JOIN positions USING (place_id)
