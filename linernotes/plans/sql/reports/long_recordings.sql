-- with: recording, artist
SELECT artist_name, length
FROM (SELECT *, sum(length) OVER () AS total, count(length) OVER () AS n FROM recording)
JOIN artist USING (artist_id)
WHERE area_id = 38 AND length::HUGEINT * n > 2 * total
ORDER BY artist_name NULLS FIRST, length
