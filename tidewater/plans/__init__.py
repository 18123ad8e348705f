"""Whole jobs over the recorded feeds; each takes ``(spark, data_dir)`` and returns a DataFrame."""
