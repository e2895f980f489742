-- with: release
SELECT rel_id, rel_group AS rel_gr_id, rel_name
FROM release
WHERE rel_group NOT IN (SELECT rel_gr_id FROM flat_release_group)
