WITH numbers AS (
    SELECT place_id, string_split(trim(coordinates, '()'), ',') AS pair
    FROM flat_place
    WHERE coordinates SIMILAR TO '\( *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *\)')
SELECT place_id, TRY_CAST(pair[1] AS DOUBLE) AS latitude, TRY_CAST(pair[2] AS DOUBLE) AS longitude
FROM numbers
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
