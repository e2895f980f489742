-- with: label_rows
SELECT label_id, label_contact,
       if(is_known, par_name, NULL) AS par_name, if(is_known, par_id, NULL) AS par_id,
       label_name, label_profile, names_parent AND NOT is_known AS was_cleared
FROM (SELECT *, par_id IS NOT NULL OR par_name IS NOT NULL AS names_parent,
             EXISTS (FROM label_rows parent WHERE parent.label_id = child.par_id) AS is_known
      FROM label_rows child)
