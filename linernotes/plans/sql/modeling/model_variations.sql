-- with: memberships
SELECT md5(concat_ws('/', 'variations', doc_no, band_no, spelling_no))::UUID::VARCHAR AS uuid,
       id.val AS artist_id, band.zid AS band_id, spelling.val AS variation
FROM (SELECT *, unnest(namevariations.name) AS spelling,
             unnest(range(len(namevariations.name))) AS spelling_no
      FROM memberships)
