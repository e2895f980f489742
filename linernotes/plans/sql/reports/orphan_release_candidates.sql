-- with: release, release_group, artist
SELECT rel_id, rel_group AS rel_gr_id, rel_name, release_group.rel_gr_id AS gr_id,
       rel_gr_name AS rel_group_name, artist_id, artist_name
FROM release JOIN artist USING (artist_id) JOIN release_group USING (artist_id)
WHERE rel_group NOT IN (SELECT rel_gr_id FROM flat_release_group)
