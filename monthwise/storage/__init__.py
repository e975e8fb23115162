"""Write results as Parquet so that readers only see committed writes. This package never deletes data."""
