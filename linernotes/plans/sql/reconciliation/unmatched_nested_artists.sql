-- with: members, artist
SELECT DISTINCT id.val AS nested_id, realname.val AS name
FROM members
WHERE id.val NOT IN (SELECT id.val FROM members JOIN artist ON artist_name = realname.val)
