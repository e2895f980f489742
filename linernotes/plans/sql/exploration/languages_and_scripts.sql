-- with: release
SELECT language, script FROM release GROUP BY language, script
