-- with: label, label_rows
WITH names AS (
    SELECT *, regexp_replace(trim(lower(label_name), ' '), ' +', ' ', 'g') AS folded
    FROM (SELECT true AS is_flat, label_name FROM label UNION SELECT false, label_name
          FROM label_rows)),
gram_sets AS (
    SELECT *, list_distinct(list_transform(range(1, length(folded) - 1),
            lambda at_: substring(folded, at_, 3))) AS grams
    FROM names),
grams AS (SELECT is_flat, label_name, len(grams) AS size, unnest(grams) AS gram FROM gram_sets)
SELECT flat.label_name AS flat_name, nested.label_name AS nested_name,
       count(*) / (flat.size + nested.size - count(*)) AS similarity
FROM grams flat JOIN grams nested USING (gram)
WHERE flat.is_flat AND NOT nested.is_flat AND flat.label_name <> nested.label_name
GROUP BY flat.label_name, nested.label_name, flat.size, nested.size
HAVING similarity >= 0.7
