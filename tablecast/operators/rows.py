"""Row numbering, seeded splits and folds that do not depend on partitioning.

Numbers, splits and folds are pure functions of the data (a key, or the row's
content and scan position), so re-running a stage after an executor is lost
gives the same rows the same ids and the same side of every split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablecast.runtime import ensure_checkpoint_dir

# Modulus and multiplier of the Park-Miller "minimal standard" generator; the
# seeded hash below is portable, so SQL engines can reproduce every split.
HASH_MODULUS = 2147483647
HASH_MULTIPLIER = 48271

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def seeded_hash(key: Column | str, seed: int) -> Column:
    """A well-mixed value in [0, 2^31 - 1) from a non-negative integer key and a seed.

    z = ((key mod p) * 48271 + seed) mod p, then z^2 mod p, all in 64-bit
    integers. Negative keys are reduced with a non-negative modulus first.
    """
    k = F.col(key) if isinstance(key, str) else key
    p = F.lit(HASH_MODULUS).cast("long")
    z = F.pmod(F.pmod(k.cast("long"), p) * F.lit(HASH_MULTIPLIER) + F.lit(seed), p)
    return F.pmod(z * z, p)


def content_key(columns: Sequence[str]) -> Column:
    """A non-negative integer key from a row's values, for tables without an id.

    Equal rows get equal keys, so exact copies fall on the same side of a split.
    """
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(HASH_MODULUS).cast("long"))


def split_flag(key: Column | str, seed: int, train_percent: int = 70) -> Column:
    """True for about ``train_percent`` percent of keys, fixed per key and seed."""
    return (seeded_hash(key, seed) % F.lit(100)) < F.lit(train_percent)


def fold_of(key: Column | str, seed: int, folds: int = 3) -> Column:
    """Fold number in [0, folds) fixed per key and seed (an integer column)."""
    return (seeded_hash(key, seed) % F.lit(folds)).cast("int")


def with_row_id(
    df: DataFrame, name: str = "row_id", start: int = 1, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... without gaps.

    Without ``order_by`` the ids follow scan order: a single input file is
    scanned in file order, so the ids follow it. With ``order_by`` the rows are
    first range-partitioned and sorted by those columns, so the ids follow the
    key whatever the input partitioning. Each row gets its partition and
    position; the small table of partition sizes (one row per partition) turns
    into running offsets, which are joined back by partition. No step moves
    rows into one partition.

    The rows are read twice, once to count partitions. A scan gives the same
    partitions each time, but a shuffle may not, so rows that come out of one are
    kept in the checkpoint folder first.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    tagged = df.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftrightunsigned(F.col("__mid"), _POSITION_BITS)
    sizes = tagged.select(part.alias("__part")).groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    position = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = tagged.withColumn("__part", part).join(F.broadcast(offsets), "__part", "left")
    return numbered.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("__off") + position + F.lit(start)).alias(name),
    )


def with_running_totals(df: DataFrame, order: Column, totals: Mapping[str, str]) -> DataFrame:
    """Append, for each ``new: old`` of ``totals``, the sum of ``old`` over all rows up to this one.

    ``order`` should differ between rows. The rows are sorted over all tasks and
    added up within each partition; only one row per partition is added up in a
    single task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    part = F.shiftrightunsigned(F.monotonically_increasing_id(), _POSITION_BITS)
    placed = df.orderBy(order).withColumn("__part", part).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("__part").agg(*[F.sum(old).alias(f"__{new}") for new, old in totals.items()])
    offsets = sums.select("__part", *[F.coalesce(F.sum(f"__{new}").over(before), F.lit(0)).alias(f"__{new}") for new in totals])
    within = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.join(F.broadcast(offsets), "__part")
    found = found.withColumns({new: F.col(f"__{new}") + F.sum(old).over(within) for new, old in totals.items()})
    return found.select(*[F.col(f"`{c}`") for c in df.columns], *totals)
