-- with: flat_links, entity_ids, list_names
WITH orphans AS (
    SELECT child_table, child_column, count(id) AS n
    FROM (SELECT child_table, child_column, parent AS table_name, unnest(held) AS id
          FROM flat_links)
    ANTI JOIN (FROM entity_ids UNION ALL SELECT list_name, code
               FROM flat_lookup NATURAL JOIN list_names)
        USING (table_name, id)
    GROUP BY ALL)
SELECT child_table, child_column, parent, coalesce(len(held), 0) AS n_rows,
       coalesce(len(held) - list_count(held), 0) AS n_null_fk, coalesce(n, 0) AS n_orphans
FROM flat_links LEFT JOIN orphans USING (child_table, child_column)
