-- with: dump_lines
SELECT 'area' AS table_name, area_id AS id FROM flat_area
UNION ALL SELECT 'artist', artist_id FROM flat_artist
UNION ALL SELECT 'label', label_id FROM flat_label
UNION ALL SELECT 'place', place_id FROM flat_place
UNION ALL SELECT 'recording', rec_id FROM flat_recording
UNION ALL SELECT 'release', rel_id FROM flat_release
UNION ALL SELECT 'release_group', rel_gr_id FROM flat_release_group
UNION ALL SELECT 'url', url_id FROM flat_url
UNION ALL SELECT feed, id FROM dump_lines WHERE well_formed
