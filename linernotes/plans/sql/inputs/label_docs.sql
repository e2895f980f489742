SELECT * FROM nested_label WHERE data_quality.val IS DISTINCT FROM 'Entirely Incorrect'
