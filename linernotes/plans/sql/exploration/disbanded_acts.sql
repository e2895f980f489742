-- with: artist
SELECT artist_id, artist_name, begin_year, end_year
FROM artist
WHERE artist_type <> 1 AND begin_year > 1990 AND (ended OR end_year IS NOT NULL)
