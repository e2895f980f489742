-- with: staged_work
SELECT * FROM staged_work
