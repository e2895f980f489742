-- with: work, recording
SELECT work_id, title_key, count(DISTINCT rec_id) AS n_recordings,
       count(DISTINCT artist_id) AS n_artists, min(rec_id) AS first_rec_id
FROM (SELECT *, lower(regexp_replace(trim(work_name, ' '), '( *\([^()]*\))+$', '')) AS title_key
      FROM work)
JOIN (SELECT *, lower(regexp_replace(trim(rec_name, ' '), '( *\([^()]*\))+$', '')) AS title_key
      FROM recording)
    USING (title_key)
WHERE title_key <> ''
GROUP BY work_id, title_key
