-- with: artist_docs
SELECT * FROM artist_docs WHERE len(groups.name) > 0
