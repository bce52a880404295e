"""Row numbering, splits and folds do not depend on partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablecast.operators.rows import fold_of, seeded_hash, split_flag, with_row_id
from tablecast.plans import passengers
from tablecast.sources.tables import read_table


def test_row_ids_follow_scan_order_across_partitions(spark):
    df = spark.range(0, 10_000, numPartitions=7).withColumnRenamed("id", "value")
    numbered = with_row_id(df, "row_id").collect()
    assert sorted(r.row_id for r in numbered) == list(range(1, 10_001))
    assert all(r.row_id == r.value + 1 for r in numbered)


def test_row_ids_with_empty_partitions(spark):
    df = spark.range(0, 5, numPartitions=9)
    ids = sorted(r.row_id for r in with_row_id(df, "row_id", start=11).collect())
    assert ids == [11, 12, 13, 14, 15]


def test_row_ids_follow_file_order(spark, data_root):
    score = read_table(spark, os.path.join(data_root, "sf0.01"), "digits_score").select("pixel300", "pixel400")
    numbered = with_row_id(score, "ImageId").collect()
    assert [r.ImageId for r in numbered] == list(range(1, len(numbered) + 1))
    plain = score.collect()
    assert [(r.pixel300, r.pixel400) for r in numbered] == [tuple(r) for r in plain]


def test_split_is_a_function_of_the_key(spark, data_root):
    base = os.path.join(data_root, "odd")
    one = {(r.PassengerId, r.in_train) for r in passengers.survival_split(spark, base).collect()}
    shuffled = read_table(spark, base, "passengers_train").repartition(5).orderBy(F.rand(7))
    two = {(r.PassengerId, r.in_train) for r in shuffled.select("PassengerId", split_flag("PassengerId", 12345).alias("in_train")).collect()}
    assert one == two
    per_id = {}
    for pid, side in one:
        per_id.setdefault(pid, set()).add(side)
    assert all(len(sides) == 1 for sides in per_id.values())


def test_split_share_is_near_seventy_percent(spark):
    df = spark.range(1, 40_001).withColumn("t", split_flag("id", 12345))
    low = df.where("id <= 20000").agg(F.avg(F.col("t").cast("double"))).first()[0]
    high = df.where("id > 20000").agg(F.avg(F.col("t").cast("double"))).first()[0]
    bound = 3 * (0.21 / 20000) ** 0.5
    assert abs(low - 0.7) <= bound and abs(high - 0.7) <= bound


def test_seeded_hash_matches_portable_formula(spark):
    p = 2147483647
    keys = [0, 1, 2, 12345, 2**40 + 17, 9_000_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(seeded_hash("k", 12345)).collect()]
    want = [(((k % p) * 48271 + 12345) % p) ** 2 % p for k in keys]
    assert got == want
    folds = [r[0] for r in df.select(fold_of("k", 12345, 3)).collect()]
    assert folds == [w % 3 for w in want]


def test_row_ids_by_key_ignore_partitioning(spark):
    base = spark.range(0, 3_000).select((F.col("id") * 7919 % 3001).alias("k"))
    one = {(r.k, r.n) for r in with_row_id(base.coalesce(1), "n", order_by=["k"]).collect()}
    many = {(r.k, r.n) for r in with_row_id(base.repartition(6), "n", order_by=["k"]).collect()}
    assert one == many
    assert sorted(n for _, n in one) == list(range(1, 3_001))
    assert all(n == rank + 1 for rank, (k, n) in enumerate(sorted(one)))


def test_row_ids_after_a_shuffle(spark):
    rows = spark.range(0, 300_000).select(
        (F.col("id") * 7919 % 300_007).alias("key"), *[F.hash("id", F.lit(i)).alias(f"c{i}") for i in range(4)]
    )
    for df in (with_row_id(rows, order_by=["key"]), with_row_id(rows.dropDuplicates(["key"]))):
        found = df.agg(F.count("*"), F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()
        assert tuple(found) == (300_000, 300_000, 1, 300_000)
    sorted_rows = with_row_id(rows, order_by=["key"]).select("row_id", "key").orderBy("row_id").limit(1000).collect()
    assert [r.key for r in sorted_rows] == sorted(r.key for r in sorted_rows)
