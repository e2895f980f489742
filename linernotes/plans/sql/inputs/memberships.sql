-- with: artist_docs
SELECT *, unnest(groups.name) AS band, unnest(range(len(groups.name))) AS band_no FROM artist_docs
