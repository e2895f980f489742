-- with: release_group
SELECT rel_gr_id, rel_gr_name, artist_id, comment FROM release_group WHERE rel_gr_type = 1
