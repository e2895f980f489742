-- with: staged_event, staged_work
WITH mentions AS (
    SELECT event_id, if(entry[1] = '@', 'artist', 'work') AS target_type,
           substring(entry, 4, 36) AS gid
    FROM (SELECT event_id, unnest(string_split(setlist, '\n')) AS entry FROM staged_event)
    WHERE regexp_matches(entry, '^[@*] \[[0-9a-f-]{36}\|'))
SELECT DISTINCT event_id, target_type, gid, target_id
FROM mentions
LEFT JOIN (SELECT 'artist' AS target_type, gid, artist_id AS target_id FROM flat_artist
           UNION ALL SELECT 'work', gid, work_id FROM staged_work) USING (target_type, gid)
