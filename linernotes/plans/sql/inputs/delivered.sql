-- with: json_lines
SELECT line_id, feed, file_name,
       (doc ->> '$.id.Val')::BIGINT AS id,
       doc ->> '$.name.Val' AS name,
       doc ->> '$.realname.Val' AS realname,
       doc ->> '$.profile.Val' AS profile,
       doc ->> '$.contactinfo.Val' AS contact,
       doc ->> '$.parentLabel.Val' AS par_name,
       (doc ->> '$.parentLabel.Zid')::BIGINT AS par_id,
       (doc ->> '$.data_quality.Val') IS DISTINCT FROM 'Entirely Incorrect' AS trusted,
       json_extract(doc, '$.groups.name[*]') AS bands,
       len(json_extract(doc, '$.urls.url[*]')) AS n_urls,
       len(json_extract(doc, '$.aliases.name[*]')) AS n_aliases,
       len(json_extract(doc, '$.namevariations.name[*]')) AS n_variations
FROM (SELECT *, if(well_formed, raw_line, '{}') AS doc FROM json_lines)
WHERE well_formed
