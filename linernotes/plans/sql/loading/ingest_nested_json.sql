-- with: json_files, delivered
SELECT file.*, count(line_id) AS n_loaded, count(*) FILTER (trusted) AS n_clean,
       coalesce(sum(n_urls) FILTER (trusted), 0)::BIGINT AS n_urls
FROM json_files file
LEFT JOIN delivered doc ON accepted AND doc.feed = file.feed AND doc.file_name = file.file_name
GROUP BY ALL
