-- with: dump_lines
SELECT id AS event_id, fields[3] AS event_name,
       fields[4] AS begin_year, fields[5] AS begin_month, fields[6] AS begin_day,
       fields[7] AS end_year, fields[8] AS end_month, fields[9] AS end_day,
       fields[10] AS start_time, fields[11] AS event_type, fields[12] AS cancelled,
       fields[13] AS setlist, fields[14] AS comment
FROM dump_lines
WHERE feed = 'event' AND well_formed
