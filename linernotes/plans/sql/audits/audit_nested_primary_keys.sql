-- with: label_rows, sublabel, artist_urls
SELECT *, n_rows = n_distinct AS is_key
FROM (SELECT 'label.label_id' AS candidate, count(*) AS n_rows,
             count(DISTINCT label_id) AS n_distinct,
             count(*) - count(label_id) AS n_null
      FROM label_rows
      UNION ALL
      SELECT 'sublabel.sub_id', count(*), count(DISTINCT sub_id), count(*) - count(sub_id)
      FROM sublabel
      UNION ALL
      SELECT 'band.id', count(*), count(DISTINCT zid), count(*) - count(zid)
      FROM (SELECT DISTINCT band.val, band.zid FROM memberships)
      UNION ALL
      SELECT 'artist_url.url', count(*), count(DISTINCT url), count(*) - count(url) FROM artist_urls
      UNION ALL
      SELECT 'artist.id+band_id', count(*), count(DISTINCT (id.val, band.zid)),
             count(*) FILTER (id.val IS NULL OR band.zid IS NULL)
      FROM memberships)
