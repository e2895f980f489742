-- with: date_parts
WITH years AS (
    SELECT range AS written,
           range + CASE WHEN range <= 20 THEN 2000 WHEN range <= 99 THEN 1900 ELSE 0 END AS meant
    FROM range(10000)
    WHERE range NOT BETWEEN 100 AND 999)
SELECT date_parts.*,
       try(make_date(first.meant, begin_month, begin_day)) AS begin_date,
       try(make_date(last.meant, end_month, end_day)) AS end_date
FROM date_parts
LEFT JOIN years first ON first.written = begin_year
LEFT JOIN years last ON last.written = end_year
