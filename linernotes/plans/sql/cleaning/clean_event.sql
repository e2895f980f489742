-- with: event
SELECT event_id, event_name, begin_year, begin_month, begin_day, end_year, end_month, end_day,
       start_time, event_type, cancelled, setlist, comment
FROM event
