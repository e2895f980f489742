-- with: area, artist, label, place
SELECT area_id, area_name, area_type,
       (SELECT count(*) FROM artist WHERE area_id = area.area_id) AS n_artists,
       (SELECT count(*) FROM artist WHERE begin_area_id = area.area_id) AS n_started,
       (SELECT count(*) FROM artist JOIN flat_recording USING (artist_id)
        WHERE area_id = area.area_id) AS n_recordings,
       (SELECT count(*) FROM label WHERE label_area_id = area.area_id) AS n_labels,
       (SELECT count(*) FROM place WHERE area_id = area.area_id) AS n_places
FROM area
