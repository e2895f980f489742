-- with: memberships
SELECT count(*) AS n_rows, count(DISTINCT pair) AS n_distinct,
       count(*) FILTER (pair[1] IS NULL OR pair[2] IS NULL) AS n_null,
       count(DISTINCT pair) FILTER (copies > 1) AS n_repeated_ids, n_rows = n_distinct AS is_key
FROM (SELECT [id.val, band.zid] AS pair, count(*) OVER (PARTITION BY id.val, band.zid) AS copies
      FROM memberships)
