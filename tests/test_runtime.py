"""Named views for SQL text, and the shared folder for outputs."""

from __future__ import annotations

import os

from tablecast.functions.sql import register_functions, run_sql
from tablecast.runtime import fresh_dir, shared_dir, spread


def test_run_sql_names_each_table(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, 10)], "k int, w int")
    out = run_sql(spark, "SELECT a.v, b.w FROM a JOIN b ON a.k = b.k", a=a, b=b).collect()
    assert [tuple(r) for r in out] == [("x", 10)]


def test_registered_functions_are_listed(spark):
    names = register_functions(spark)
    assert {"convertDouble", "extractTitle", "convertEmbarked", "pClass1", "pClass2", "embarkedC",
            "embarkedQ", "hasFamily", "child", "male", "female", "convertNumberToIntOrZero"} == set(names)


def test_outputs_live_below_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == (configured.rstrip("/") if configured else shared_dir(spark))
    one, two = fresh_dir(spark, "exports", "x"), fresh_dir(spark, "exports", "x")
    assert one != two and one.startswith(root) and not os.path.exists(one)


def test_spread_deals_rows_over_the_asked_partitions(spark):
    small = spark.range(0, 1000, numPartitions=1)
    assert spread(small, 5).rdd.getNumPartitions() == 5
    assert spread(small).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
