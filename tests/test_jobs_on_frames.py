"""The jobs on the caller's own tables, and streams over tables of several files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablecast.functions.columns import parse_int_or_zero
from tablecast.operators.models import ridge
from tablecast.plans import survival
from tablecast.plans.houses import house_profile
from tablecast.sources.tables import read_table
from tablecast.streaming.reports import stream_house_column_summary, stream_port_counts, stream_survival_rate_by_class
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The tables as folders of several part files."""
    base = tempfile.mkdtemp(prefix="tables-")
    for name in ("passengers_train", "passengers_score", "houses_train"):
        table = read_table(spark, os.path.join(data_root, "sf0.001"), name)
        table.repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_ridge_with_very_many_features(spark):
    rows = [(float(i % 7), Vectors.sparse(5000, {i % 5000: 1.0, 4999: float(i % 3)})) for i in range(60)]
    model = ridge(0.1, "y").fit(spark.createDataFrame(rows, ["y", "features"]))
    assert model.numFeatures == 5000


def test_integer_coercion_by_type(spark):
    df = spark.createDataFrame([(65.9, "65.0"), (None, "12"), (float("nan"), None)], "d double, s string")
    parsed = df.select(*[parse_int_or_zero(c, df.schema[c].dataType, default=-1).alias(c) for c in ("d", "s")])
    assert [tuple(r) for r in parsed.collect()] == [(65, -1), (-1, 12), (-1, -1)]


def test_predictions_by_model(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = survival.survival_job_predictions_by_model(spark, base)
    alone = survival.run_survival_job(spark, base, "nb").output
    assert_same_rows(found.select("PassengerId", "nb").collect(), alone.collect())
    assert found.where(F.col("agree") != ((F.col("lr") == F.col("dt")) & (F.col("dt") == F.col("rf")) & (F.col("rf") == F.col("nb")))).count() == 0
