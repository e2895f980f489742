-- with: release
SELECT count(*) AS n_rows, count(DISTINCT barcode) AS n_distinct,
       count(*) - count(barcode) AS n_null,
       count(DISTINCT barcode) FILTER (copies > 1) AS n_repeated_ids, n_rows = n_distinct AS is_key
FROM (SELECT barcode, count(*) OVER (PARTITION BY barcode) AS copies FROM release)
