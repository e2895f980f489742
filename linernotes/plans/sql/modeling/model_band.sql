-- with: memberships
SELECT DISTINCT band.val AS name, band.zid AS id FROM memberships
