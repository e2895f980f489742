-- with: artist
SELECT 'artist' AS child_table, 'end_area_id' AS child_column, 'area' AS parent, count(*) AS n_rows,
       count(*) - count(end_area_id) AS n_null_fk,
       count(end_area_id) - count(flat_area.area_id) AS n_orphans
FROM artist LEFT JOIN flat_area ON flat_area.area_id = end_area_id
