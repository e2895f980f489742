-- with: place
SELECT place_id, flat_place.area_id AS area_text, flat_area.area_id, area_name
FROM flat_place JOIN place USING (place_id) JOIN flat_area ON flat_area.area_id = place.area_id
