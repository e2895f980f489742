-- with: place, area
SELECT DISTINCT place_name AS places, area_name AS areas, area_id
FROM place JOIN area USING (area_id)
WHERE length(place_name) > 15
ORDER BY area_id, places
