-- Every value of every JSON line, with the kind of value that its path calls for.
SELECT line_id, type, atom ->> '$' AS text,
       CASE WHEN route = '$' THEN 'object'
            WHEN NOT list_contains(known_keys, split_part(route, '.', 2)) THEN NULL
            WHEN route SIMILAR TO '\$\.\w+' THEN 'object'
            WHEN route SIMILAR TO
                '\$\.((groups|aliases|namevariations)\.name|urls\.url|sublabels\.label)(\[\])?'
                THEN if(ends_with(route, '[]'), 'object', 'list')
            WHEN route IN ('$.id.Val', '$.parentLabel.Zid', '$.groups.name[].Zid',
                           '$.aliases.name[].Zid', '$.sublabels.label[].Zid') THEN 'id'
            WHEN route SIMILAR TO
                '\$\.(name|realname|profile|data_quality|contactinfo|parentLabel)\.Val'
              OR route SIMILAR TO '\$\.((groups|aliases|namevariations)\.name|urls\.url)\[\]\.Val'
                THEN 'text'
       END AS wanted
FROM (SELECT line_id, node.type, node.atom,
             replace(regexp_replace(node.fullkey, '\[[0-9]+\]', '[]', 'g'), '"', '') AS route,
             ['id', 'name', 'profile', 'data_quality', 'urls']
                 || if(feed = 'artist_json', ['realname', 'groups', 'aliases', 'namevariations'],
                       ['contactinfo', 'parentLabel', 'sublabels']) AS known_keys
      FROM source_lines, json_tree(if(json_valid(raw_line), raw_line, '"unreadable"')) AS node
      WHERE feed IN ('artist_json', 'label_json'))
