-- with: url, url_listings
SELECT DISTINCT listing.url, url_id AS flat_id, nested_id, url_type
FROM url_listings listing JOIN url flat ON listing.url = flat.link
