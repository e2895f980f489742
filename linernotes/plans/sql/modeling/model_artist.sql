-- with: memberships
SELECT md5(concat_ws('/', 'artist', doc_no, band_no))::UUID::VARCHAR AS uuid,
       id.val AS id, band.zid AS band_id, realname.val AS name, profile.val AS profile
FROM memberships
