-- with: area
SELECT 'input' AS stage, area_id, area_type, ended FROM flat_area
UNION ALL
SELECT 'replaced', area_id, nullif(area_type, '\N'),
       CASE ended WHEN 't' THEN 'True' WHEN 'f' THEN 'False' ELSE nullif(ended, '\N') END
FROM flat_area
UNION ALL
SELECT 'cast', area_id, area_type::VARCHAR, ended::VARCHAR FROM area
