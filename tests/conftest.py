"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "passengers_train",
    "passengers_score",
    "houses_train",
    "houses_score",
    "house_codes",
    "digits_train",
    "digits_score",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tablecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Without spark.checkpoint.dir the library keeps its outputs in a fresh
    # temporary folder of its own, which is right for a local test session.
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
