"""Running reports over labelled records that arrive as Parquet files.

Each report is the batch report's own aggregation applied to a stream, so the
final snapshot equals the batch result over all files, whatever the arrival
order, batch sizes or restarts in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators import profile
from tablecast.runtime import fresh_dir
from tablecast.streaming import schemas
from tablecast.streaming.engine import file_stream, latest_snapshot, run_until_done, table_source, write_snapshots


def running_port_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Passengers per port of embarkation, kept current as files arrive."""
    stream = file_stream(spark, source, schemas.PASSENGERS_TRAIN, pattern, max_files_per_trigger)
    return write_snapshots(profile.count_by(stream, "Embarked", "CNT"), output, checkpoint,
                           available_now=available_now)


def running_survival_rate_by_class(
    spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Survival rate per ticket class, kept current as files arrive."""
    stream = file_stream(spark, source, schemas.PASSENGERS_TRAIN, pattern, max_files_per_trigger)
    return write_snapshots(profile.rate_by(stream, "Pclass", "Survived"), output, checkpoint,
                           available_now=available_now)


def running_house_summary(
    spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """The per-column house summary, kept current as files arrive.

    The state is one row of mergeable aggregates per column (count, mean,
    deviation, extremes), to which each snapshot adds the column's name.
    """
    schema = schemas.HOUSES_TRAIN
    stream = file_stream(spark, source, schema, pattern, max_files_per_trigger)
    aggregated = profile.summary_statistics(stream, schema.fields)
    positions = range(1, len(schema.fields) + 1)
    return write_snapshots(aggregated, output, checkpoint,
                           reshape=lambda batch: profile.summary_rows(batch, schema.fields, positions),
                           available_now=available_now)


def _run_over_table(spark: SparkSession, base: str, table: str, start) -> DataFrame:
    work = fresh_dir(spark, "streams", table)
    query = start(spark, output=f"{work}/out", checkpoint=f"{work}/checkpoint", **table_source(spark, base, table))
    run_until_done(query)
    return latest_snapshot(spark, f"{work}/out")


def stream_port_counts(spark: SparkSession, base: str) -> DataFrame:
    """Port counts of the labelled passengers, computed as a file stream."""
    return _run_over_table(spark, base, "passengers_train", running_port_counts)


def stream_survival_rate_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate per class of the labelled passengers, computed as a file stream."""
    return _run_over_table(spark, base, "passengers_train", running_survival_rate_by_class)


def stream_house_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """The training-house column summary, computed as a file stream."""
    return _run_over_table(spark, base, "houses_train", running_house_summary)
