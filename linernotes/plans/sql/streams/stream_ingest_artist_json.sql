-- with: delivered
SELECT id, (band ->> '$.Zid')::BIGINT AS band_id, band ->> '$.Val' AS band_name, realname AS name
FROM (SELECT id, realname, unnest(bands) AS band FROM delivered
      WHERE feed = 'artist_json' AND trusted)
