"""Batch jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write
also take an output folder and default to a fresh one below ``spark.checkpoint.dir``.
"""
