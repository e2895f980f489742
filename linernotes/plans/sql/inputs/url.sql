SELECT url_id,
       nullif(link, '\N') AS link
FROM flat_url
