-- with: dump_lines
SELECT feed, file_name, count(*) AS n_lines,
       count(*) FILTER (NOT well_formed) AS n_malformed, n_malformed <= 100 AS accepted
FROM dump_lines
GROUP BY feed, file_name
