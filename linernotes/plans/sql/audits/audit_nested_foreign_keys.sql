-- with: label_rows, sublabel, label_urls, artist_urls
WITH label_ids AS (SELECT DISTINCT label_id AS known FROM label_rows)
SELECT 'label.par_id' AS relation, count(*) AS n_rows, count(*) - count(par_id) AS n_null_fk,
       count(par_id) - count(known) AS n_orphans
FROM label_rows LEFT JOIN label_ids ON known = par_id
UNION ALL
SELECT 'sublabel.origin_label_id', count(*), count(*) - count(origin_label_id),
       count(origin_label_id) - count(known)
FROM sublabel LEFT JOIN label_ids ON known = origin_label_id
UNION ALL
SELECT 'sublabel.sub_id', count(*), count(*) - count(sub_id), count(sub_id) - count(known)
FROM sublabel LEFT JOIN label_ids ON known = sub_id
UNION ALL
SELECT 'label_url.label_id', count(*), count(*) - count(label_id), count(label_id) - count(known)
FROM label_urls LEFT JOIN label_ids ON known = label_id
UNION ALL
SELECT 'artist_url.artist_id', count(*), count(*) - count(artist_id),
       count(artist_id) - count(known)
FROM artist_urls LEFT JOIN (SELECT DISTINCT id.val AS known FROM memberships) ON known = artist_id
UNION ALL
SELECT 'artist.band_id', count(*), count(*) - count(band.zid), count(band.zid) - count(known)
FROM memberships LEFT JOIN (SELECT DISTINCT band.zid AS known FROM memberships) ON known = band.zid
