-- with: artist, label, artist_docs, label_docs
WITH artist_texts AS (
    SELECT id.val AS id, name.val AS name, realname.val AS realname, profile.val AS profile,
           data_quality.val AS data_quality, nullif(len(groups.name), 0) AS groups,
           nullif(len(aliases.name), 0) AS aliases,
           nullif(len(namevariations.name), 0) AS namevariations, nullif(len(urls.url), 0) AS urls
    FROM artist_docs),
label_texts AS (
    SELECT id.val AS id, name.val AS name, contactinfo.val AS contactinfo, profile.val AS profile,
           data_quality.val AS data_quality, parentlabel.val AS parentlabel,
           nullif(len(sublabels.label), 0) AS sublabels, nullif(len(urls.url), 0) AS urls
    FROM label_docs),
counts AS (
    FROM (SELECT 'flat_artist' AS table_name, count(*) AS n_rows,
                 count(nullif(COLUMNS(*)::VARCHAR, '')) FROM artist)
        UNPIVOT (n_filled FOR column_name IN (* EXCLUDE (table_name, n_rows)))
    UNION ALL
    FROM (SELECT 'flat_label' AS table_name, count(*) AS n_rows,
                 count(nullif(COLUMNS(*)::VARCHAR, '')) FROM label)
        UNPIVOT (n_filled FOR column_name IN (* EXCLUDE (table_name, n_rows)))
    UNION ALL
    FROM (SELECT 'nested_artist' AS table_name, count(*) AS n_rows,
                 count(nullif(COLUMNS(*)::VARCHAR, '')) FROM artist_texts)
        UNPIVOT (n_filled FOR column_name IN (* EXCLUDE (table_name, n_rows)))
    UNION ALL
    FROM (SELECT 'nested_label' AS table_name, count(*) AS n_rows,
                 count(nullif(COLUMNS(*)::VARCHAR, '')) FROM label_texts)
        UNPIVOT (n_filled FOR column_name IN (* EXCLUDE (table_name, n_rows))))
SELECT table_name, column_name, n_rows, n_filled, n_filled / nullif(n_rows, 0) AS filled_share
FROM counts
