-- with: release, release_group
SELECT rel_id, rel_name, rel_gr_id, rel_gr_name FROM release
JOIN release_group ON rel_group = rel_gr_id
