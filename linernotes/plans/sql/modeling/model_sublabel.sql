-- with: sublabel
SELECT * FROM sublabel
