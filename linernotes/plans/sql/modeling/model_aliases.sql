-- with: memberships
SELECT md5(concat_ws('/', 'aliases', doc_no, band_no, alias_no))::UUID::VARCHAR AS uuid,
       id.val AS artist_id, band.zid AS band_id, name.val AS name,
       other.zid AS alias_id, other.val AS alias
FROM (SELECT *, unnest(aliases.name) AS other, unnest(range(len(aliases.name))) AS alias_no
      FROM memberships)
