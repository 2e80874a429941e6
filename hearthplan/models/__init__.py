"""Models fitted to the data to replace fixed assumptions and impute missing values."""
