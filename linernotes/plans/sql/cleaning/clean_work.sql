-- with: work
SELECT work_id, work_name, work_type, comment FROM work
