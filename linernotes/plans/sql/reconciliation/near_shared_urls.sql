-- with: url, url_listings
WITH pages AS (
    SELECT address,
           (address).trim(' ').lower().split_part('#', 1)
               .regexp_replace('^([a-z][a-z0-9+.-]*://)?(www\.)?', '')
               .regexp_replace('\?((ref|utm_[a-z]+)=[^&]*&?)+$', '')
               .rtrim('/') AS page
    FROM (SELECT link AS address FROM url UNION SELECT url FROM url_listings))
SELECT DISTINCT url_id AS flat_id, link AS flat_url, url_type, nested_id, listed.url AS nested_url
FROM url
JOIN pages flat ON flat.address = link
JOIN pages nested ON nested.page = flat.page AND nested.address <> flat.address
JOIN url_listings listed ON listed.url = nested.address
WHERE flat.page <> ''
