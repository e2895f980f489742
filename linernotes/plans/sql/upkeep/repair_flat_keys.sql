-- with: dump_lines, entity_ids, list_names
-- Each reference is a list of its column, its parent and its text.
WITH versions (table_name, id, line_id, last_up, refs) AS (
    SELECT 'area', area_id, NULL, last_up, [['area_type', 'area_type', area_type]] FROM flat_area
    UNION ALL SELECT 'artist', artist_id, NULL, last_up,
        [['artist_type', 'artist_type', artist_type], ['area_id', 'area', area_id],
         ['gender', 'gender', gender], ['begin_area_id', 'area', begin_area_id],
         ['end_area_id', 'area', end_area_id]] FROM flat_artist
    UNION ALL SELECT 'label', label_id, NULL, last_up,
        [['label_type', 'label_type', label_type], ['label_area_id', 'area', label_area_id]]
    FROM flat_label
    UNION ALL SELECT 'place', place_id, NULL, last_up,
        [['place_type', 'place_type', place_type], ['area_id', 'area', area_id]] FROM flat_place
    UNION ALL SELECT 'recording', rec_id, NULL, last_up,
        [['artist_id', 'artist', artist_id::VARCHAR]] FROM flat_recording
    UNION ALL SELECT 'release', rel_id, NULL, last_up,
        [['artist_id', 'artist', artist_id::VARCHAR],
         ['rel_group', 'release_group', rel_group::VARCHAR], ['status', 'release_status', status],
         ['language', 'language', language], ['script', 'script', script]] FROM flat_release
    UNION ALL SELECT 'release_group', rel_gr_id, NULL, last_up,
        [['artist_id', 'artist', artist_id::VARCHAR],
         ['rel_gr_type', 'release_group_type', rel_gr_type]] FROM flat_release_group
    UNION ALL SELECT 'url', url_id, NULL, last_up, [] FROM flat_url
    UNION ALL SELECT feed, id, line_id, NULL,
        if(feed = 'event', [['event_type', 'event_type', fields[11]]], [])
    FROM dump_lines WHERE well_formed),
kept AS (
    SELECT *, count(*) OVER same_id - 1 AS n_dropped
    FROM (SELECT *, list_transform(refs, lambda r: TRY_CAST(regexp_extract(
              r[3], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)) AS held
          FROM versions)
    WINDOW same_id AS (PARTITION BY table_name, id)
    QUALIFY row_number() OVER (same_id ORDER BY line_id DESC, last_up DESC NULLS LAST,
        list_transform(held, lambda n: {'is_known': n IS NOT NULL, 'n': n}) DESC) = 1),
parents (parent, value) AS (
    FROM entity_ids UNION ALL SELECT list_name, code FROM flat_lookup NATURAL JOIN list_names),
dangling AS (
    SELECT table_name, id, string_agg(column_name, ',' ORDER BY place) AS names
    FROM (SELECT table_name, id, unnest(refs)[1] AS column_name, unnest(refs)[2] AS parent,
                 unnest(held) AS value, unnest(range(len(refs))) AS place FROM kept)
    ANTI JOIN parents USING (parent, value)
    WHERE value IS NOT NULL
    GROUP BY table_name, id)
SELECT table_name, id, n_dropped, last_up, coalesce(names, '') AS cleared
FROM kept LEFT JOIN dangling USING (table_name, id)
WHERE n_dropped > 0 OR names IS NOT NULL
