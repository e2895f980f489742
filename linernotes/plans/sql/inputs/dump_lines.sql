SELECT *, len(fields) = if(feed = 'event', 16, 7) AND id IS NOT NULL AS well_formed
FROM (SELECT *,
             list_transform(string_split(raw_line, chr(9)), lambda f: nullif(f, '')) AS fields,
             TRY_CAST(regexp_extract(split_part(raw_line, chr(9), 1),
                 '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS id
      FROM source_lines
      WHERE feed IN ('event', 'work'))
