"""Column summaries and bins: every width, empty tables, extreme values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecast.operators.profile import binned_rate, summarize


@pytest.mark.parametrize("width", [1, 5, 785])
def test_summary_of_an_empty_table_has_a_row_per_column(spark, width):
    df = spark.createDataFrame([], ", ".join(f"c{i} double" for i in range(width)))
    rows = summarize(df).collect()
    assert sorted(r.column for r in rows) == sorted(df.columns)
    assert all(r.non_null == 0 and r["mean"] is None and r.max_value is None for r in rows)


def test_summary_ignores_nulls_at_any_width(spark):
    wide = spark.range(1, 5).select(
        *[F.when(F.col("id") > 1, F.col("id") + i).alias(f"c{i}") for i in range(200)], F.lit(None).cast("int").alias("none")
    )
    rows = {r.column: r for r in summarize(wide).collect()}
    assert (rows["c7"].non_null, rows["c7"]["mean"], rows["c7"].stddev, rows["c7"].max_value) == (3, 10.0, 1.0, 11.0)
    assert (rows["none"].non_null, rows["none"]["mean"], rows["none"].position) == (0, None, 201)


def test_bins_end_at_the_largest_integer(spark):
    df = spark.createDataFrame([(0, 1), (2147483647, 0)], "v int, hit int")
    rows = sorted(map(tuple, binned_rate(df, F.col("v"), "hit").select("bin_start", "bin_end", "rows").collect()))
    assert rows[0][0] == 0 and rows[-1][1] == 2147483647 and [r[2] for r in rows] == [1, 1]


def test_bins_of_an_empty_table(spark):
    assert binned_rate(spark.createDataFrame([], "v int, hit int"), F.col("v"), "hit").count() == 0
