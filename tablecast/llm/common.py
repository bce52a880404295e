"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from tablecast.runtime import ensure_checkpoint_dir

# A word is a run of characters other than the six ASCII white-space characters,
# which is also how ``bytes.split()`` splits.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts in ``column`` fill about ``limit`` bytes each.

    This bounds what a task holds at once, whatever the length of the texts; a
    longer text comes alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    # Python workers live on; they should not hold on to the memory of past batches.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow`` for rows with texts or lists, which can be long.

    Spark hands tasks 10,000 rows at a time, which with long values can fill their
    memory. Where the session keeps that default, it is lowered to 1,000 rows.
    """
    spark = df.sparkSession
    if int(spark.conf.get(_BATCH_ROWS)) == 10_000:
        spark.conf.set(_BATCH_ROWS, "1000")
    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; NULL reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b), as (node, component).

    The component is its smallest node. Every round points each node's larger
    neighbours, then the node itself, at the smallest neighbour, until only stars
    are left; the number of rounds grows with the logarithm of the longest chain.
    Links stay in Spark throughout, and a node with very many links is split by
    adaptive execution, as its links are joined with a single row.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        edges = saved(
            joined.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


# Running totals are added up in stretches of so many places.
_STRETCH = 4096


def join_spread(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``values``, which has each ``key`` once, however many rows share a key.

    Keys with more than a thousandth of all rows, of which there are fewer than a
    thousand, are looked up in a broadcast table, so that their rows stay spread over
    all tasks. ``rows`` is read several times and should be saved.
    """
    crowded = saved(rows.groupBy(key).count().where(F.col("count") * 1000 > rows.count()).select(key))
    looked_up = rows.join(F.broadcast(crowded.join(values, key, "left")), key)
    others = rows.join(F.broadcast(crowded), key, "left_anti").join(values, key, "left")
    return looked_up.unionByName(others)


def running(
    rows: DataFrame, key: str, place: str, total: Callable[[Column | str], Column], **columns: Column
) -> DataFrame:
    """``rows`` with running totals of ``columns`` over each ``key``, in order of the whole number ``place``.

    ``total`` is ``F.sum`` or ``F.bit_xor``. A key's rows are added up in stretches, so
    one with very many rows spreads over many tasks. ``rows`` is read twice.
    """
    join = Column.bitwiseXOR if total is F.bit_xor else Column.__add__
    rows = rows.withColumns({f"_{name}": column.cast("long") for name, column in columns.items()})
    rows = rows.withColumn("_stretch", F.floor(F.col(place) / _STRETCH))
    ahead = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    before = rows.groupBy(key, "_stretch").agg(*[total(f"_{name}").alias(name) for name in columns])
    before = before.select(key, "_stretch", *[F.coalesce(total(n).over(ahead), F.lit(0)).alias(n) for n in columns])
    found = rows.join(before, [key, "_stretch"])
    found = found.withColumns({name: join(F.col(name), total(f"_{name}").over(within)) for name in columns})
    return found.drop("_stretch", *[f"_{name}" for name in columns])
