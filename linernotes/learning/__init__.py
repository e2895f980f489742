"""Models that impute missing values in the flat catalogue, trained on its complete rows."""
