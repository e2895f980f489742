-- with: label
SELECT label_id, label_name, begin_year, end_year, try(end_year - begin_year) AS duration
FROM label
QUALIFY duration = max(duration) OVER ()
