"""Named input tables stored as Parquet below one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load ``<base>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base, name))
