-- with: recording
SELECT rec_name, count(*) AS n_recordings
FROM recording
WHERE rec_name IS NOT NULL
GROUP BY rec_name
ORDER BY n_recordings DESC, rec_name
LIMIT 10
