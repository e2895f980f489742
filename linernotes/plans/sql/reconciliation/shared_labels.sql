-- with: label_classes
SELECT label_name AS nested_label_name FROM label_classes WHERE domain = 'Shared Labels'
