-- with: delivered
SELECT id AS label_id, contact AS label_contact, par_name, par_id,
       name AS label_name, profile AS label_profile
FROM delivered
WHERE feed = 'label_json'
