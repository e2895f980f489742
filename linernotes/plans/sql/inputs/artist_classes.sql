-- with: artist, members
SELECT artist_name,
       if(artist_name IN (SELECT realname.val FROM members), 'Shared Artists',
          'Flat Artists Only') AS domain
FROM artist
UNION
SELECT realname.val,
       if(realname.val IN (SELECT artist_name FROM artist), 'Shared Artists', 'Nested Artists Only')
FROM members
