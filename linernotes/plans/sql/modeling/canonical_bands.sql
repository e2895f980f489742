-- with: memberships
SELECT id, first(spelling ORDER BY spelling IS NULL, n DESC, spelling) AS name,
       count(spelling) AS n_spellings, sum(n)::BIGINT AS n_mentions
FROM (SELECT band.zid AS id, band.val AS spelling, count(*) AS n FROM memberships GROUP BY ALL)
WHERE id IS NOT NULL
GROUP BY id
