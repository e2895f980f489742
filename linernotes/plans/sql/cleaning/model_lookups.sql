SELECT list_name, code, name,
       if(list_name IN ('language', 'script'), short_name, NULL) AS short_name,
       if(list_name = 'script', script_code, NULL) AS script_code,
       if(list_name IN ('area_type', 'event_type', 'gender', 'place_type', 'release_status'),
          comment, NULL) AS comment
FROM flat_lookup
WHERE list_name IN ('area_type', 'artist_type', 'event_type', 'gender', 'label_type', 'language',
                    'place_type', 'release_group_type', 'release_status', 'script')
