-- with: label_docs
SELECT doc_no, data_quality.val AS data_quality FROM label_docs
