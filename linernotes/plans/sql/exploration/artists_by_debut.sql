-- with: artist
SELECT artist_id, artist_name, begin_year
FROM artist
ORDER BY begin_year DESC NULLS LAST, artist_id
