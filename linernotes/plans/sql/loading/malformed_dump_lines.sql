-- with: dump_files
SELECT feed, file_name, line_id, raw_line, accepted
FROM dump_lines JOIN dump_files USING (feed, file_name)
WHERE NOT well_formed
