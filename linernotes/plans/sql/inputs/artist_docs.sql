SELECT * FROM nested_artist WHERE data_quality.val IS DISTINCT FROM 'Entirely Incorrect'
