-- with: memberships
SELECT doc_no, band_no, url_no, band.zid AS group_id, band.val AS band_name,
       id.val AS artist_id, address.val AS url
FROM (SELECT *, unnest(urls.url) AS address, unnest(range(len(urls.url))) AS url_no
      FROM memberships)
