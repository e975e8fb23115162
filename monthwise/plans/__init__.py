"""Batch jobs. Each takes `(spark, source)` and keyword options, and returns its result as a DataFrame.

`source` is a folder of Parquet tables or a mapping of DataFrames. `as_of` is the run date. Jobs that save tables
write them under `output_dir`, or to shared scratch space if it is not set.
"""
