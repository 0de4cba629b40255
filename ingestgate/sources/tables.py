"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestgate.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))
