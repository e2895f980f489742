SELECT list_name, code,
       nullif(name, '\N') AS name,
       nullif(short_name, '\N') AS short_name
FROM flat_lookup
