-- with: label_docs
SELECT id.val AS origin_label_id, child.zid AS sub_id
FROM (SELECT id, unnest(sublabels.label) AS child FROM label_docs)
