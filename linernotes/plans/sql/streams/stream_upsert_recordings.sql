-- with: recording
SELECT rec_id, rec_name, artist_id, length, comment, last_up
FROM recording
QUALIFY 1 = row_number() OVER (
    PARTITION BY rec_id
    ORDER BY last_up DESC NULLS LAST, artist_id DESC, length DESC NULLS LAST,
             rec_name DESC NULLS LAST, comment DESC NULLS LAST)
