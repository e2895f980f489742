-- with: release_group
SELECT rel_gr_id, rel_gr_name, artist_id, rel_gr_type, comment FROM release_group
