-- with: nested_entries, artist
SELECT DISTINCT nested_name, kind
FROM nested_entries
WHERE nested_name IN (SELECT artist_name FROM artist)
  OR nested_name IN (SELECT sort_name FROM artist)
