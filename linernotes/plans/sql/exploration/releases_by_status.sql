-- with: release
SELECT status, quality, count(*) AS n_releases FROM release GROUP BY status, quality
