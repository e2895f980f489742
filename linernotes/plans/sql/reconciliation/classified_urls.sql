-- with: url, url_listings
SELECT link AS url,
       if(link IN (SELECT listing.url FROM url_listings listing), 'Shared URLs',
          'Flat URLs Only') AS domain
FROM url
UNION
SELECT url, if(url IN (SELECT link FROM url), 'Shared URLs', 'Nested URLs Only') FROM url_listings
