-- with: place
SELECT place_id, place_name, area_id, min(place_id) OVER same_place AS original_id
FROM place
WHERE area_id IS NOT NULL AND trim(place_name, ' ') <> ''
WINDOW same_place AS (
    PARTITION BY area_id,
                 regexp_replace(trim(lower(place_name), ' '), ' +', ' ', 'g'),
                 regexp_replace(trim(lower(coalesce(address, '')), ' '), ' +', ' ', 'g'))
QUALIFY place_id <> original_id
