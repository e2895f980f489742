-- with: nested_entries, artist
SELECT kind, nested_id, nested_name, artist_id AS flat_id,
       CASE WHEN artist_name = sort_name THEN 'both'
            WHEN sort_name = nested_name THEN 'sort_name' ELSE 'name' END AS matched_on
FROM nested_entries JOIN artist ON nested_name IN (artist_name, sort_name)
