"""The warehouse models.  Each is a pure function from DataFrames to a DataFrame."""
