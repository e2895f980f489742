-- with: artist, recording, release_group
SELECT artist_id, artist_name,
       (SELECT count(*) FROM recording WHERE artist_id = artist.artist_id) AS num_recs,
       (SELECT avg(length) FROM recording WHERE artist_id = artist.artist_id) AS mean_length,
       (SELECT count(*) FROM flat_release WHERE artist_id = artist.artist_id) AS num_releases,
       (SELECT count(*) FROM release_group WHERE artist_id = artist.artist_id) AS num_groups,
       (SELECT count(*) FROM release_group
        WHERE artist_id = artist.artist_id AND rel_gr_type = 1) AS num_albums
FROM artist
