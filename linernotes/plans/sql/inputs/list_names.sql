SELECT unnest(['area_type', 'artist_type', 'event_type', 'gender', 'label_type', 'language',
               'place_type', 'release_group_type', 'release_status', 'script']) AS list_name
