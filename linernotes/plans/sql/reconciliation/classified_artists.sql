-- with: artist_classes
SELECT * FROM artist_classes
