-- with: artist, label, place
SELECT entity, range AS active_year, count(*) AS n_active,
       count(*) FILTER (begin_year = range) AS n_started
FROM (SELECT 'artist' AS entity, begin_year, end_year FROM artist
      UNION ALL SELECT 'label', begin_year, end_year FROM label
      UNION ALL SELECT 'place', begin_year, end_year FROM place)
JOIN range(1000, 2021) ON range BETWEEN begin_year AND coalesce(end_year, 2020)
WHERE begin_year >= 1000
GROUP BY entity, range
