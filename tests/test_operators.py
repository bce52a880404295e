"""Profiling, encoding and filtering operators on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablecast.operators import profile
from tablecast.operators.features import (
    category_vocabulary,
    codebook_one_hot,
    feature_assembler,
    keep_real_rows,
    one_hot_stages,
)


@pytest.mark.parametrize(
    "lo, hi, bins, step",
    [(0, 0, 10, 1), (0, 7, 10, 1), (0, 10, 10, 1), (0, 11, 10, 2), (0, 512, 10, 100), (0, 80, 50, 2),
     (3, 3, 50, 1), (None, None, 10, 1), (-5, 95, 10, 10), (0, 2001, 10, 500)],
)
def test_nice_step(spark, lo, hi, bins, step):
    found = profile.nice_step(F.lit(lo).cast("int"), F.lit(hi).cast("int"), bins)
    assert spark.range(1).select(found).first()[0] == step


def test_binned_rate_weights(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (2, 0)], "fare int, y int")
    row = profile.binned_rate(df, F.col("fare"), "y", 10).collect()
    # span 1 with at most 10 bins gives step 1, so fares 1 and 2 are separate bins
    assert {r.bin_start: (r.rate_unweighted, r.rate_weighted) for r in row} == {1: (1.0, 1.0), 2: (0.0, 0.0)}
    wide = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (2, 0), (95, 1)], "fare int, y int")
    first = [r for r in profile.binned_rate(wide, F.col("fare"), "y", 10).collect() if r.bin_start == 0][0]
    assert (first.fares, first.rows, first.rate_unweighted, first.rate_weighted) == (2, 4, 0.5, 0.75)


def test_histogram_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(a, a % 2) for a in range(0, 81)] + [(0, 1)] * 5, "age int, y int")
    rows = profile.histogram(df, F.col("age"), "y", 50).collect()
    assert sum(r.cnt for r in rows) == 86
    assert all(r.bin_end - r.bin_start == 2 for r in rows)


def test_summary_of_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5, "a"), (None, 5, None)], "x double, c int, t string")
    got = {r.column: r for r in profile.summarize(df).collect()}
    assert got["x"].non_null == 0 and got["x"].mean is None and got["x"].min_value is None
    assert got["c"].stddev == 0.0 and got["c"].mean == 5.0
    assert got["t"].min_text == "a" and got["t"].mean is None and got["t"].non_null == 1
    single = spark.createDataFrame([(1.5,)], "x double")
    assert profile.summarize(single).first().stddev is None


def test_index_order_and_one_hot_width(spark):
    df = spark.createDataFrame([(v,) for v in (20, 20, 120, 120, 30, 150)], "code int")
    vocab = {r.level: r.idx for r in category_vocabulary(df, ["code"]).collect()}
    assert [lv for lv, _ in sorted(vocab.items(), key=lambda kv: kv[1])] == ["120", "20", "150", "30"]
    model = Pipeline(stages=one_hot_stages(["code"], drop_last=True, handle_invalid="error")).fit(df)
    encoded = {r.code: r.v for r in model.transform(df).select("code", vector_to_array("code_OHE").alias("v")).collect()}
    assert encoded[30] == [0.0, 0.0, 0.0]
    assert encoded[120] == [1.0, 0.0, 0.0]
    keep = Pipeline(stages=one_hot_stages(["code"], drop_last=True, handle_invalid="keep")).fit(df)
    unseen = spark.createDataFrame([(999,), (None,), (30,)], "code int")
    rows = keep.transform(unseen).select(vector_to_array("code_OHE").alias("v")).collect()
    assert [r.v for r in rows] == [[0.0] * 4, [0.0] * 4, [0.0, 0.0, 0.0, 1.0]]


def test_codebook_one_hot(spark):
    df = spark.createDataFrame([(20,), (150,), (None,), (7,)], "c int")
    idx, vec = codebook_one_hot(F.col("c"), ["20", "150", "30"])
    got = df.select(idx.alias("i"), vec.alias("v")).collect()
    assert [(r.i, r.v) for r in got] == [
        (0, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (None, [0.0, 0.0, 0.0]), (None, [0.0, 0.0, 0.0]),
    ]


def test_keep_real_rows(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "Id long")
    assert [r.Id for r in keep_real_rows(df).collect()] == [1]


def test_assembler_rejects_null_features(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception, match="null"):
        feature_assembler(["a", "b"]).transform(df).collect()


def test_approx_distinct_is_close(spark):
    df = spark.range(0, 20_000).select(
        F.col("id"), (F.col("id") % 7).alias("small"), F.lit(None).cast("string").alias("empty")
    )
    got = {r.column: r.distinct_estimate for r in profile.approx_distinct(df).collect()}
    assert abs(got["id"] - 20_000) <= 0.05 * 20_000 + 1
    assert got["small"] == 7 and got["empty"] == 0


def test_approx_quantiles_rank_error(spark):
    df = spark.range(1, 10_001).select(F.col("id").alias("v"))
    got = {round(r.p, 2): r.value for r in profile.approx_quantiles(df, "v", [0.01, 0.5, 0.99]).collect()}
    assert abs(got[0.5] - 5000) <= 100 and abs(got[0.01] - 100) <= 100 and abs(got[0.99] - 9900) <= 100
