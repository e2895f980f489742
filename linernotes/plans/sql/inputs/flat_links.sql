-- with: area, artist, event, label, place, recording, release, release_group
SELECT 'area' AS child_table, 'area_type' AS child_column, 'area_type' AS parent,
       list(area_type) AS held FROM area
UNION ALL SELECT 'artist', 'area_id', 'area', list(area_id) FROM artist
UNION ALL SELECT 'artist', 'artist_type', 'artist_type', list(artist_type) FROM artist
UNION ALL SELECT 'artist', 'begin_area_id', 'area', list(begin_area_id) FROM artist
UNION ALL SELECT 'artist', 'gender', 'gender', list(gender) FROM artist
UNION ALL SELECT 'event', 'event_type', 'event_type', list(event_type) FROM event
UNION ALL SELECT 'label', 'label_area_id', 'area', list(label_area_id) FROM label
UNION ALL SELECT 'label', 'label_type', 'label_type', list(label_type) FROM label
UNION ALL SELECT 'place', 'area_id', 'area', list(area_id) FROM place
UNION ALL SELECT 'place', 'place_type', 'place_type', list(place_type) FROM place
UNION ALL SELECT 'recording', 'artist_id', 'artist', list(artist_id) FROM recording
UNION ALL SELECT 'release', 'artist_id', 'artist', list(artist_id) FROM release
UNION ALL SELECT 'release', 'language', 'language', list(language) FROM release
UNION ALL SELECT 'release', 'rel_group', 'release_group', list(rel_group) FROM release
UNION ALL SELECT 'release', 'status', 'release_status', list(status) FROM release
UNION ALL SELECT 'release_group', 'artist_id', 'artist', list(artist_id) FROM release_group
UNION ALL SELECT 'release_group', 'rel_gr_type', 'release_group_type', list(rel_gr_type)
FROM release_group
