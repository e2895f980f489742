-- with: gender_counts
SELECT * FROM gender_counts ORDER BY counts, type NULLS FIRST
