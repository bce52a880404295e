"""Contiguous shards of equal size in bytes.

Rows are put in one global order by range partitioning. Each partition's total
gives where it begins, a running sum inside it where each row lies, and the
shards are cut at equal distances. Nothing but the partitions' totals is ever
brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecast.llm.common import join_spread, saved
from tablecast.sources.tables import read_table

SHARDS = 8

# Rows with one text stay in one shard while they fill at most this part of it.
WHOLE_GROUP = 0.02


def balanced_shards(docs: DataFrame, shards: int = SHARDS, whole_group: float = WHOLE_GROUP) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` shards of near equal size.

    Returns doc_id, size (bytes of the text plus one, for its end), text_crc32,
    shard, and slot, the row's position in its shard without gaps. Equal texts
    are neighbours, and stay in one shard unless they fill more than ``whole_group``
    of it; a larger group is cut where the balance needs it. With 1, only groups
    larger than a shard are cut, and with 0 none stays whole. NULL texts count as empty.
    A shard is at most one text, or one such group, larger or smaller than the mean.
    """
    if shards < 1 or whole_group < 0:
        raise ValueError("shards must be at least 1, and whole_group at least 0")
    order = ["text_hash", "text_crc32", "doc_id"]
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
    )
    everything = Window.partitionBy()
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("part")
        .agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_size").over(ahead), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(ahead), F.lit(0)).alias("rows_before"),
            (F.sum("part_size").over(everything) / shards).alias("shard_size"),
        )
    )
    within = Window.partitionBy("part").orderBy(*order)
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = saved(
        rows.withColumn("running", running)
        .withColumn("row", F.row_number().over(within))
        .join(parts, "part")
        .withColumn("start", F.col("bytes_before") + F.col("running") - F.col("size"))
        .withColumn("row", F.col("rows_before") + F.col("row"))
        .withColumn("same_text", F.struct("text_hash", "text_crc32"))
        .drop("part", "running", "bytes_before", "rows_before")
    )
    groups = (
        placed.groupBy("same_text")
        .agg(
            F.min("start").alias("group_start"),
            F.sum("size").alias("group_size"),
            F.first("shard_size").alias("of"),
            F.count("*").alias("copies"),
        )
        .where((F.col("copies") > 1) & (F.col("group_size") <= whole_group * F.col("of")))
        .drop("of", "copies")
    )
    middle = F.coalesce(F.col("group_start") + F.col("group_size") / 2, F.col("start") + F.col("size") / 2)
    cut = join_spread(placed, groups, "same_text").withColumn(
        "shard", F.least(F.floor(middle / F.col("shard_size")), F.lit(shards - 1)).cast("int")
    )
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot among eight shards of near equal size in bytes."""
    return balanced_shards(read_table(spark, base, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
