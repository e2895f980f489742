-- with: label_classes
SELECT count(*) AS n_labels, count(*) FILTER (domain = 'Shared Labels') AS n_shared
FROM label_classes
