-- with: recording
SELECT count(*) AS n_rows, count(length) AS n_timed FROM recording
