-- with: label, missing_parents
WITH nested AS (SELECT label_name FROM label_rows UNION SELECT par_name FROM missing_parents)
SELECT label_name, if(label_name IN (FROM nested), 'Shared Labels', 'Flat Labels Only') AS domain
FROM label
UNION
SELECT label_name,
       if(label_name IN (SELECT label_name FROM label), 'Shared Labels', 'Nested Labels Only')
FROM nested
