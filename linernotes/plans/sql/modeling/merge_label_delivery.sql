-- with: delivered
WITH versions AS (
    SELECT id AS label_id, contact AS label_contact, par_name, par_id, name AS label_name,
           profile AS label_profile, trusted, true AS is_delivered, line_id AS arrival
    FROM delivered WHERE feed = 'label_json'
    UNION ALL
    SELECT id.val, contactinfo.val, parentlabel.val, parentlabel.zid, name.val, profile.val,
           data_quality.val IS DISTINCT FROM 'Entirely Incorrect', false, doc_no
    FROM nested_label)
SELECT label_id, label_contact, par_name, par_id, label_name, label_profile,
       CASE WHEN NOT is_delivered THEN 'staged'
            WHEN bool_and(is_delivered) OVER (PARTITION BY label_id) THEN 'inserted'
            ELSE 'updated' END AS origin
FROM versions
WHERE label_id IS NOT NULL
QUALIFY trusted AND row_number() OVER (PARTITION BY label_id ORDER BY is_delivered DESC,
        arrival DESC) = 1
