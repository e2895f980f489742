-- with: release, artist, area
SELECT rel_id, rel_name, artist_name, home.area_name AS home_area, origin.area_name AS start_area
FROM release
JOIN artist USING (artist_id)
LEFT JOIN area home ON home.area_id = artist.area_id
LEFT JOIN area origin ON origin.area_id = artist.begin_area_id
