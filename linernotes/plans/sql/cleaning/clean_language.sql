-- with: codes
SELECT code AS language_id, name AS language_name, short_name AS lang_name_short
FROM codes
WHERE list_name = 'language'
