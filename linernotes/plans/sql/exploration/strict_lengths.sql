SELECT rec_id, number AS length
FROM (SELECT *, TRY_CAST(regexp_extract(length, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$',
        1) AS BIGINT) AS number
      FROM flat_recording) staged
WHERE number IS NOT NULL OR coalesce(staged.length, '') IN ('', '\N')
