"""What the survival forest is worth on passengers it has not seen, and what it relies on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.operators.models import accuracy_by, probability_of, roc_curve
from tablecast.operators.rows import with_row_id
from tablecast.plans.survival import LABEL, PART, SPLIT_SEED, TRAIN, survival_pipeline, with_split
from tablecast.sources.tables import read_table

# The columns that the features are derived from.
INPUTS = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


def fitted_and_held_out(train: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The forest fitted on the training part of the split, and the rows of the other part."""
    split = with_split(train)
    return survival_pipeline("rf").fit(split.where(F.col(PART))), split.where(~F.col(PART))


def survival_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """Survivors found and false alarms at every probability that the forest gives a held-out passenger."""
    model, held_out = fitted_and_held_out(read_table(spark, base, TRAIN))
    scored = model.transform(held_out).select(LABEL, probability_of(1).alias("probability"))
    return roc_curve(scored, LABEL, "probability")


def with_shuffled(df: DataFrame, columns: list[str], seed: int = SPLIT_SEED) -> DataFrame:
    """``df`` with ``shuffled``: the ``columns`` of another row, each row's handed on exactly once.

    Rows are numbered twice, in scan order and in a random order of those numbers, and
    joined where the numbers meet, so the permutation runs over all rows without
    bringing them together.
    """
    numbered = with_row_id(df, "__row")
    given = numbered.select(F.struct(*columns).alias("shuffled"), F.xxhash64("__row", F.lit(seed)).alias("__key"), F.col("__row").alias("__from"))
    given = with_row_id(given, "__row", order_by=["__key", "__from"])
    return numbered.join(given.select("__row", "shuffled"), "__row").drop("__row")


def feature_importance(model: PipelineModel, rows: DataFrame, columns: list[str] = INPUTS) -> DataFrame:
    """Accuracy of ``model`` on ``rows``, and what is left of it once each column is shuffled.

    Every row is scored once as it is and once for each column with that column's
    shuffled value, all in one pass.
    """

    def variant(changed: str | None):
        cells = [F.col(f"shuffled.{c}" if c == changed else c).alias(c) for c in columns]
        return F.struct(F.lit(changed or "").alias("feature"), *cells)

    shuffled = with_shuffled(rows.select(LABEL, *columns), columns)
    variants = shuffled.select(LABEL, F.inline(F.array(*[variant(c) for c in [None, *columns]])))
    found = {r["feature"]: r["accuracy"] for r in accuracy_by(model.transform(variants), LABEL, "feature").collect()}
    usual = found.get("")
    losses = [(c, usual, found.get(c), None if usual is None else usual - found[c]) for c in columns]
    return rows.sparkSession.createDataFrame(
        losses, "feature string, accuracy double, shuffled_accuracy double, loss double"
    )


def survival_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much held-out accuracy the forest loses when one passenger column is shuffled."""
    return feature_importance(*fitted_and_held_out(read_table(spark, base, TRAIN)))
