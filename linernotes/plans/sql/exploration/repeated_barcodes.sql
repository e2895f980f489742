-- with: release
SELECT barcode, count(*) AS n_releases FROM release GROUP BY barcode HAVING count(barcode) > 1
