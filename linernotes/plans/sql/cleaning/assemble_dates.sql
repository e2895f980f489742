-- with: dates
SELECT entity, entity_id, begin_date, end_date FROM dates
