-- with: label_classes
SELECT * FROM label_classes
