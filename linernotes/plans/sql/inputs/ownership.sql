-- with: label_docs
SELECT id.val AS node, name.val AS name,
       if(parentlabel.zid IN (SELECT id.val FROM label_docs), parentlabel.zid, NULL) AS parent
FROM label_docs
WHERE id.val IS NOT NULL
QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id.val)
