-- with: event, codes
SELECT DISTINCT event_name, name AS type
FROM event JOIN codes ON list_name = 'event_type' AND code = event_type
