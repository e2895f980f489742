-- with: recording
SELECT rec_id, rec_name, length FROM recording QUALIFY length = max(length) OVER ()
