-- with: json_values
SELECT line_id, feed, file_name,
       regexp_matches(raw_line, '^\s*\{') AND line_id NOT IN (
           SELECT line_id FROM json_values
           WHERE type <> 'NULL' AND CASE wanted
               WHEN 'object' THEN type <> 'OBJECT'
               WHEN 'list' THEN type <> 'ARRAY'
               WHEN 'text' THEN type <> 'VARCHAR'
               WHEN 'id' THEN type = 'DOUBLE' OR TRY_CAST(regexp_extract(
                   text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) IS NULL END
       ) AS well_formed,
       raw_line
FROM source_lines
WHERE feed IN ('artist_json', 'label_json')
