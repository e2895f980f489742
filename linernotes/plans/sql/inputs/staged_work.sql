-- with: dump_lines
SELECT id AS work_id, fields[2] AS gid, fields[3] AS work_name, fields[4] AS work_type,
       fields[5] AS comment, fields[6] AS edits_pend, fields[7] AS last_up
FROM dump_lines
WHERE feed = 'work' AND well_formed
