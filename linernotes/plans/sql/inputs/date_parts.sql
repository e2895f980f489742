-- with: area, artist, label, place, event
SELECT 'area' AS entity, area_id AS entity_id, COLUMNS('_(year|month|day)$') FROM area
UNION ALL SELECT 'artist', artist_id, COLUMNS('_(year|month|day)$') FROM artist
UNION ALL SELECT 'label', label_id, COLUMNS('_(year|month|day)$') FROM label
UNION ALL SELECT 'place', place_id, COLUMNS('_(year|month|day)$') FROM place
UNION ALL SELECT 'event', event_id, COLUMNS('_(year|month|day)$') FROM event
