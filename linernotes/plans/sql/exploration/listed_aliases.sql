-- with: artist_docs
SELECT id.val AS artist_id, other.zid AS alias_id, other.val AS alias
FROM (SELECT id, unnest(aliases.name) AS other FROM artist_docs)
