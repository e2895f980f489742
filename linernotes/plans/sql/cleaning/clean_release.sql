-- with: release
SELECT rel_id, rel_name, artist_id, rel_group, status, packaging, language, script,
       barcode, comment, quality
FROM release
