-- with: label_docs
SELECT id.val AS label_id, contactinfo.val AS label_contact, parentlabel.val AS par_name,
       parentlabel.zid AS par_id, name.val AS label_name, profile.val AS label_profile
FROM label_docs
