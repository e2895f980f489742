-- with: event
SELECT event_id, start_time,
       CASE WHEN start_time SIMILAR TO '([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}'
            THEN epoch(start_time::TIME)::BIGINT END AS start_seconds
FROM event
