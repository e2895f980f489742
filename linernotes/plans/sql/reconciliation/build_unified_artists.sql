-- with: artist, area, recording, artist_docs
WITH flat AS (
    SELECT artist_id AS flat_id, artist_name, sort_name, area_name,
           (SELECT count(DISTINCT rec_id) FROM recording
            WHERE recording.artist_id = artist.artist_id) AS n_recordings
    FROM artist LEFT JOIN area USING (area_id)),
nested AS (
    SELECT id.val AS nested_id, name.val AS nested_name, realname.val AS real_name,
           coalesce(list_unique(list_transform(groups.name, lambda g: g.zid)), 0) AS n_bands,
           coalesce(list_unique(list_transform(urls.url, lambda u: u.val)), 0) AS n_urls
    FROM artist_docs
    WHERE id.val IS NOT NULL
    QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id.val)),
candidates AS (
    SELECT DISTINCT flat_id, nested_id
    FROM (SELECT flat_id, unnest([artist_name, sort_name]) AS spelling FROM flat)
    JOIN (SELECT nested_id, unnest([nested_name, real_name]) AS spelling FROM nested)
    USING (spelling)
    WHERE spelling <> ''),
merged AS (
    SELECT flat_id, nested_id AS partner FROM candidates
    QUALIFY count(*) OVER (PARTITION BY flat_id) = 1 AND count(*) OVER (PARTITION BY nested_id) = 1)
SELECT flat_id, nested_id,
       CASE WHEN partner IS NOT NULL THEN 'merged'
            WHEN flat_id IN (SELECT flat_id FROM candidates)
              OR nested_id IN (SELECT nested_id FROM candidates) THEN 'ambiguous'
            ELSE 'unmatched' END AS status,
       coalesce(artist_name, nested_name) AS artist_name, area_name, n_recordings, real_name,
       n_bands::BIGINT AS n_bands, n_urls::BIGINT AS n_urls
FROM flat LEFT JOIN merged USING (flat_id) FULL JOIN nested ON nested_id = partner
