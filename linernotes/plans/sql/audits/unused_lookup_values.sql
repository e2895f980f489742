-- with: flat_links, codes, list_names
SELECT list_name, code, name
FROM codes NATURAL JOIN list_names JOIN flat_links ON parent = list_name
WHERE list_contains(held, code) IS NOT TRUE
