SELECT md5('label/' || doc_no)::UUID::VARCHAR AS uuid, id.val AS label_id FROM nested_label
