-- with: entity_names, entity_ids
SELECT table_name, count(copies) AS n_rows, count(DISTINCT id) AS n_distinct,
       count(copies) - count(id) AS n_null,
       count(DISTINCT id) FILTER (copies > 1) AS n_repeated_ids, n_rows = n_distinct AS is_key
FROM entity_names
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM entity_ids)
  USING (table_name)
GROUP BY table_name
