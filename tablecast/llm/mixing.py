"""Mixing sources to target weights.

A mix takes a set number of words from each source. Its plan works on blocks:

1. Every source gets a target from its weight and, from that, an exact quota of
   blocks. A block is a stretch of the source's documents in random order.
2. The quotas are dealt to the output shards by a splitting tree. At each node a
   random half of the blocks, without replacement, goes left and the rest right,
   so that the sources' counts on each side follow the multivariate
   hypergeometric distribution: every shard looks like a draw from the full mix
   and no block is drawn twice.
3. Each shard takes the documents of its blocks, in an order of its own.

Only the plan (a bounded number of blocks) is handled as a whole; documents are
placed by prefix sums over small buckets, so a source that holds most of the
corpus spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecast.llm.common import WORD, saved
from tablecast.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SHARDS = 8
SEED = 20

_BLOCKS = 1 << 14
_BUCKET_ROWS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE
) -> DataFrame:
    """Target words of each source, from a table of (source, size).

    Sources in code-point order, NULL last, take the weights in turn. They share
    ``share`` times all words by weight, but none gets more than twice its size;
    what is above goes to the others, again by weight. With sources in order of
    size per weight, the level (words per unit of weight) that remains if all
    earlier ones are full rises until the last full source and falls after it, so
    the right level is the highest.
    """
    if not 0 <= share <= MOST_REPEATS:
        raise ValueError(f"share must be from 0 to {MOST_REPEATS}")
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("level", (share * F.sum("source_size").over(everything) - earlier) / open_weight)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .withColumn("quota", F.round("target").cast("long"))
        .select("source", "source_no", "source_size", "source_rows", "target", "quota")
    )


def deal_blocks(sources: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(source_no, block, shard): every source's blocks, dealt to the shards by a splitting tree."""
    blocks = (
        sources.where("quota > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) DIV block_words"))))
        .select("source_no", "block", F.lit(0).alias("shard"), F.lit(shards).alias("end"))
    )
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "source_no", "block"), "source_no", "block"))
        middle = F.expr("(shard + end + 1) DIV 2")
        left = F.round(F.count("*").over(node) * (middle - F.col("shard")) / (F.col("end") - F.col("shard")))
        blocks = (
            blocks.withColumn("middle", middle)
            .withColumn("goes_left", drawn <= left)
            .select(
                "source_no",
                "block",
                F.expr("IF(goes_left OR middle >= end, shard, middle)").alias("shard"),
                F.expr("IF(goes_left, middle, end)").alias("end"),
            )
        )
    return blocks.select("source_no", "block", "shard")


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source and any others).

    Returns doc_id, row_hash, source, size and source_size in words, target, and
    draws: up to two of (shard, words), one for each time that the document is
    taken. A second pass over a source begins when the first has taken all of it.
    Only the document in which a source's quota ends is taken in part. NULL texts
    have size 0; equal seeds give equal plans.
    """
    sizes = saved(
        docs.select(
            "doc_id",
            F.xxhash64("*").alias("row_hash"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = source_targets(sizes, weights, share).withColumn(
        "block_words", F.ceil((F.sum("quota").over(Window.partitionBy()) + 1) / _BLOCKS)
    )
    sources = saved(sources)
    dealt = saved(deal_blocks(sources, shards, seed))
    rows = (
        sizes.withColumnRenamed("source", "of_source")
        .join(sources, F.col("of_source").eqNullSafe(F.col("source")))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "row_hash"))
        .withColumn("bucket", F.expr(f"pmod(place, source_rows DIV {_BUCKET_ROWS} + 1)"))
    )
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("source_no", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(buckets, ["source_no", "bucket"]).withColumn(
        "start", F.col("before") + F.sum("size").over(within) - F.col("size")
    )
    for name, start in (("first", F.col("start")), ("second", F.col("start") + F.col("source_size"))):
        words = F.least("size", F.greatest(F.col("quota") - start, F.lit(0)))
        looked_up = dealt.select("source_no", F.col("block").alias("at_block"), F.col("shard").alias(f"{name}_shard"))
        placed = (
            placed.withColumn("at_block", F.when(words > 0, F.floor(start / F.col("block_words"))))
            .join(looked_up, ["source_no", "at_block"], "left")
            .drop("at_block")
            .withColumn(name, F.when(words > 0, F.struct(F.col(f"{name}_shard").alias("shard"), words.alias("words"))))
        )
    draws = F.filter(F.array("first", "second"), lambda draw: draw["shard"].isNotNull())
    return placed.select("doc_id", "row_hash", "source", "size", "source_size", "target", draws.alias("draws"))


def mix(docs: DataFrame, **settings: object) -> DataFrame:
    """The mixed corpus: rows of ``docs``, all columns, once for each time that the plan takes them.

    A document taken in part keeps its first words. The shards follow one another, each with
    its documents in an order of its own.
    """
    plan = (
        mixing_plan(docs, **settings)
        .where(F.size("draws") > 0)
        .groupBy("row_hash")
        .agg(F.flatten(F.collect_list("draws")).alias("draws"), F.first("size").alias("size"))
    )
    names = docs.columns
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("*").alias("row_hash"))
    copies = Window.partitionBy("row_hash").orderBy("row_hash")
    taken = (
        rows.join(plan, "row_hash")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .withColumn("draw", F.explode("draws"))
        .withColumn("shard", F.col("draw.shard"))
        .withColumn("place", F.xxhash64("shard", "row_hash", "draw"))
    )
    # Every shard gets its own tasks, which follow one another.
    shards = settings.get("shards", SHARDS)
    tasks = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    task = F.col("shard") * tasks + F.pmod("place", F.lit(tasks))
    taken = taken.repartitionById(shards * tasks, task.cast("int")).sortWithinPartitions("place")
    with_space = F.regexp_extract_all("document.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    part = F.array_join(F.slice(with_space, 1, F.col("draw.words").cast("int")), "")
    text = F.when(F.col("draw.words") < F.col("size"), part).otherwise(F.col("document.text"))
    return taken.select(*[text.alias(n) if n == "text" else F.col("document")[n].alias(n) for n in names])


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document, with its source's target."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixing_plan(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "draws")
