-- with: memberships
SELECT 'person' AS kind, id.val AS nested_id, realname.val AS nested_name FROM memberships
UNION
SELECT 'band', band.zid, band.val FROM memberships
