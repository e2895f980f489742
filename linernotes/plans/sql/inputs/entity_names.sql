SELECT unnest(['area', 'artist', 'event', 'label', 'place', 'recording', 'release',
               'release_group', 'url', 'work']) AS table_name
