-- with: recording
SELECT avg(length) AS mean_length FROM recording
