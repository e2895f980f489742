-- with: artist_urls
SELECT url, count(*) AS n_rows, count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT group_id) AS n_groups
FROM artist_urls
WHERE url IS NOT NULL
GROUP BY url
HAVING n_rows > 1
