"""Declared schemas, table readers, CSV landing folders and Parquet stores."""
