"""Column profiles, grouped target rates, binned charts and approximate sketches.

Every report is one aggregation over the whole table: partial aggregates form
on each partition and only small buffers cross the shuffle, so a key that holds
a third of all rows costs no more than any other. Results that describe columns
are reshaped from one aggregated row, never by collecting data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tablecast.functions.columns import INT_MAX, INT_MIN

SUMMARY_COLUMNS = [
    "column",
    "position",
    "data_type",
    "non_null",
    "mean",
    "stddev",
    "min_value",
    "max_value",
    "min_text",
    "max_text",
]

# Columns of each kind that a group holds: few enough for one compiled aggregation.
_SLOTS = {"number": 6, "text": 3}


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def summary_statistics(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """One row of statistics for each column of ``fields`` by its place in the list.

    Every row is unfolded into groups of a few columns, and the groups are summarized
    side by side, so that tables of any width take one aggregation with few buffers.
    Partial aggregates leave one row per group and partition to shuffle. The same
    aggregation runs over a stream.
    """
    places = {
        "number": [i for i, f in enumerate(fields) if _is_numeric(f)],
        "text": [i for i, f in enumerate(fields) if not _is_numeric(f)],
    }
    slots = {kind: min(_SLOTS[kind], len(found)) for kind, found in places.items()}
    groups = max(-(-len(found) // _SLOTS[kind]) for kind, found in places.items())
    types = {"number": "double", "text": "string"}

    def cell(kind: str, group: int, slot: int) -> Column:
        at = group * slots[kind] + slot
        found = places[kind]
        value = F.col(f"`{fields[found[at]].name}`") if at < len(found) else F.lit(None)
        return value.cast(types[kind]).alias(f"{kind}{slot}")

    cells = [(kind, slot) for kind, count in slots.items() for slot in range(count)]
    unfolded = df.select(
        F.posexplode(F.array(*[F.struct(*[cell(kind, group, slot) for kind, slot in cells]) for group in range(groups)])).alias("group", "cell")
    )
    totals, rows = [], []
    for kind, slot in cells:
        value, numeric = F.col(f"cell.{kind}{slot}"), kind == "number"
        found = {"non_null": F.count(value), f"min_{kind}": F.min(value), f"max_{kind}": F.max(value)}
        if numeric:
            found |= {"mean": F.avg(value), "stddev": F.stddev_samp(value)}
        totals += [total.alias(f"{kind}{slot}_{name}") for name, total in found.items()]
        named = lambda name, of: F.col(f"{kind}{slot}_{name}") if name in found else F.lit(None).cast(of)
        place = F.get(F.array(*map(F.lit, places[kind])), F.col("group") * slots[kind] + slot)
        rows.append(
            F.struct(
                place.alias("place"),
                named("non_null", "long").alias("non_null"),
                named("mean", "double").alias("mean"),
                named("stddev", "double").alias("stddev"),
                named("min_number", "double").alias("min_value"),
                named("max_number", "double").alias("max_value"),
                named("min_text", "string").alias("min_text"),
                named("max_text", "string").alias("max_text"),
            )
        )
    return unfolded.groupBy("group").agg(*totals).select(F.inline(F.array(*rows))).where("place IS NOT NULL")


def summary_rows(statistics: DataFrame, fields: Sequence[StructField], positions: Sequence[int]) -> DataFrame:
    """The result of :func:`summary_statistics` with column names, also for a table without rows."""
    spark = statistics.sparkSession
    named = [(i, f.name, positions[i], f.dataType.simpleString()) for i, f in enumerate(fields)]
    columns = spark.createDataFrame(named, "place int, column string, position int, data_type string")
    found = columns.join(statistics, "place", "left").withColumn("non_null", F.coalesce("non_null", F.lit(0)))
    return found.select(*SUMMARY_COLUMNS)


def summarize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed summary row per column, computed in a single pass over ``df``.

    Columns: column, position (1-based table order), data_type, non_null, mean,
    stddev (n - 1 divisor; NULL below two values), min_value, max_value for
    numeric columns, min_text, max_text for the others.
    """
    chosen = [(i + 1, f) for i, f in enumerate(df.schema.fields) if columns is None or f.name in columns]
    positions, fields = [i for i, _ in chosen], [f for _, f in chosen]
    return summary_rows(summary_statistics(df, fields), fields, positions)


def count_by(df: DataFrame, key: Column | str, name: str = "cnt") -> DataFrame:
    """Rows per distinct key value; NULL forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def rate_by(
    df: DataFrame,
    key: Column | str,
    target: str,
    name: str = "SurvivedRate",
    with_rows: str | None = None,
) -> DataFrame:
    """Mean of a 0/1 target per key value (NULL keys form one group)."""
    aggs = [F.avg(F.col(target).cast("double")).alias(name)]
    if with_rows:
        aggs.insert(0, F.count(F.lit(1)).alias(with_rows))
    return df.groupBy(key).agg(*aggs)


_ROUND_STEPS = [m * 10**e for e in range(10) for m in (1, 2, 5)]


def nice_step(low: Column, high: Column, max_bins: int) -> Column:
    """Smallest 1, 2 or 5 times a power of ten (at least 1) with span / step <= max_bins; 1 without a range."""
    span = high.cast("long") - low.cast("long")
    steps = F.array(*[F.lit(s).cast("long") for s in _ROUND_STEPS])
    return F.coalesce(F.get(F.filter(steps, lambda step: span <= step * max_bins), 0), F.lit(1).cast("long"))


def _bins(per_value: DataFrame, max_bins: int) -> DataFrame:
    """``per_value`` (v, ...) with bin_start and bin_end, in bins of a round width.

    The range is one row, taken from the values as already grouped, so the table is read once.
    """
    step = per_value.agg(nice_step(F.min("v"), F.max("v"), max_bins).alias("step"))
    start = F.floor(F.col("v") / F.col("step")) * F.col("step")
    return per_value.crossJoin(F.broadcast(step)).withColumns(
        {
            "bin_start": F.greatest(start, F.lit(INT_MIN)).cast("int"),
            "bin_end": F.least(start + F.col("step"), F.lit(INT_MAX)).cast("int"),
        }
    )


def binned_rate(
    df: DataFrame,
    value: Column,
    target: str,
    max_bins: int = 10,
) -> DataFrame:
    """Rates of a 0/1 ``target`` per integer ``value``, averaged per bin by :func:`bin_rates`."""
    per_value = df.groupBy(value.alias("v")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(target).cast("long")).alias("hits"),
    )
    return bin_rates(per_value, max_bins)


def bin_rates(per_value: DataFrame, max_bins: int = 10) -> DataFrame:
    """Average the target rates of single values (v, rows, hits) per bin of a round step.

    Each bin reports the number of distinct values, its rows, the plain mean of
    the per-value rates (each value counted once) and the row-weighted rate.
    """
    return (
        _bins(per_value, max_bins)
        .groupBy("bin_start", "bin_end")
        .agg(
            F.count(F.lit(1)).alias("fares"),
            F.sum("rows").alias("rows"),
            F.avg(F.col("hits") / F.col("rows")).alias("rate_unweighted"),
            (F.sum("hits") / F.sum("rows")).alias("rate_weighted"),
        )
        .select("bin_start", "bin_end", "fares", "rows", "rate_unweighted", "rate_weighted")
    )


def histogram(
    df: DataFrame,
    value: Column,
    label: str,
    max_bins: int = 50,
) -> DataFrame:
    """Rows per (round-step bin of the integer ``value``, label) pair that has rows."""
    per_value = df.groupBy(value.alias("v"), F.col(label)).agg(F.count(F.lit(1)).alias("cnt"))
    return bin_counts(per_value, label, max_bins)


def bin_counts(per_value: DataFrame, label: str, max_bins: int = 50) -> DataFrame:
    """Add up the counts of single values (v, ``label``, cnt) per bin of a round step."""
    counts = _bins(per_value, max_bins).groupBy("bin_start", "bin_end", label).agg(F.sum("cnt").alias("cnt"))
    return counts.select("bin_start", "bin_end", label, "cnt")


def preview(df: DataFrame, order_by: str | Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by a key: a top-k per partition, then a small merge."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    accuracy: int = 10000,
    name: str = "value",
) -> DataFrame:
    """Approximate quantiles in one pass (rank error about 1 / ``accuracy``)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", name)
    ).select(F.element_at(probs, F.col("i") + 1).alias("p"), F.col(name))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column from HyperLogLog sketches, one pass.

    Each column keeps one mergeable sketch object (2^lg_config_k buckets;
    relative standard error about 1.04 / 2^(lg_config_k / 2), 0.8% at 14), so
    the aggregation buffer stays small however wide the table is. Integers and
    text are sketched as they are (text compares exactly); other types by
    their text form.
    """
    cols = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    sketched = {"int", "bigint", "string", "binary"}

    def value(c: str) -> Column:
        x = F.col(f"`{c}`")
        return x if types[c] in sketched else x.cast("string")

    agg = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(value(c), lg_config_k)).alias(f"d_{i}") for i, c in enumerate(cols)]
    )
    structs = [
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"d_{i}"), F.lit(0)).cast("long").alias("distinct_estimate"))
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*structs)))
