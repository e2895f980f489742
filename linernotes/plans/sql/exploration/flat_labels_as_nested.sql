-- with: label
SELECT 'flat' AS source, NULL::BIGINT AS par_id, label_id, label_name FROM label
