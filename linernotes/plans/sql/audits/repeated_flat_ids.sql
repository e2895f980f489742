-- with: recording, release, url, event, work
WITH entries AS (
    SELECT 'recording' AS table_name, rec_id AS id,
           json_array(rec_name, artist_id, length, comment) AS version
    FROM recording
    UNION ALL SELECT 'release', rel_id, to_json(release) FROM release
    UNION ALL SELECT 'url', url_id, to_json(url) FROM url
    UNION ALL SELECT 'event', event_id, to_json(event) FROM event
    UNION ALL SELECT 'work', work_id, to_json(work) FROM work)
SELECT table_name, id, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM entries
GROUP BY table_name, id
HAVING n_rows > 1
