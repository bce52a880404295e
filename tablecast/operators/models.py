"""Estimators of the three jobs, their scoring and their quality measures.

All fitting is done by ``pyspark.ml``: trees and forests aggregate split
statistics across partitions, logistic regression runs distributed L-BFGS,
and ridge regression aggregates the normal equations in one pass. Quality
measures are single aggregations over scored DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablecast.operators.rows import with_running_totals

DEFAULT_SEED = 12345

# The survival classifiers that can be switched between, by short name.
CLASSIFIER_KINDS = ("lr", "dt", "rf", "nb")


def classifier(kind: str, label: str, features: str = "features", seed: int = DEFAULT_SEED):
    """One of the four survival classifiers with the job's settings.

    lr: logistic regression with intercept, L2 penalty 1e-6, 100 iterations;
    dt: Gini tree of depth 5 and 32 bins; rf: 20 trees of depth 5;
    nb: multinomial naive Bayes with smoothing 1 (features must be >= 0).
    """
    if kind == "lr":
        return LogisticRegression(
            labelCol=label, featuresCol=features, maxIter=100, regParam=1e-6, elasticNetParam=0.0
        )
    if kind == "dt":
        return DecisionTreeClassifier(
            labelCol=label, featuresCol=features, maxDepth=5, maxBins=32, impurity="gini", seed=seed
        )
    if kind == "rf":
        return RandomForestClassifier(
            labelCol=label, featuresCol=features, numTrees=20, maxDepth=5, seed=seed
        )
    if kind == "nb":
        return NaiveBayes(labelCol=label, featuresCol=features, smoothing=1.0, modelType="multinomial")
    raise ValueError(f"unknown classifier kind {kind!r}; choose one of {CLASSIFIER_KINDS}")


def ridge(reg_param: float, label: str, features: str = "features") -> LinearRegression:
    """Linear regression with intercept and a standardized L2 penalty.

    Minimizes (1/2n) sum (y - b - w.x)^2 + (reg / (2 sd_y)) sum sd_j^2 w_j^2;
    Spark solves the normal equations, one distributed pass over X'X, up to 4,096
    features, and iterates to ``tol`` beyond that.
    """
    return LinearRegression(
        labelCol=label,
        featuresCol=features,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        maxIter=200,
        solver="auto",
        tol=1e-9,
    )


def accuracy_by(scored: DataFrame, label: str, group: Column | str, prediction: str = "prediction") -> DataFrame:
    """Rows and share of correct predictions per group, in one aggregation."""
    correct = (F.col(prediction) == F.col(label).cast("double")).cast("double")
    return scored.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.avg(correct).alias("accuracy"))


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Share of rows whose predicted class equals the label."""
    correct = (F.col(prediction) == F.col(label).cast("double")).cast("double")
    value = scored.agg(F.avg(correct)).first()[0]
    return float(value) if value is not None else math.nan


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root mean squared error of predictions against the label."""
    value = scored.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]
    return float(value) if value is not None else math.nan


def roc_curve(scored: DataFrame, label: str, probability: str) -> DataFrame:
    """One row per distinct probability: what is caught, and what is falsely caught, from there up.

    ``label`` is 0 or 1. A rate is NULL if no row has its label. ``area``, the same in every
    row, is the share of pairs of a 1 and a 0 in which the 1 has the higher probability, equal
    ones counting half; it is NULL without such pairs.
    """
    counts = scored.groupBy(F.col(probability).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    caught = {"true_positives": "positives", "false_positives": "negatives"}
    curve = with_running_totals(counts, F.desc("threshold"), caught)
    won = F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    whole = curve.agg(F.sum("positives").alias("ones"), F.sum("negatives").alias("zeros"), F.sum(won).alias("won"))
    ones, zeros = [F.nullif(F.col(name), F.lit(0)).cast("double") for name in ("ones", "zeros")]
    return curve.crossJoin(F.broadcast(whole)).select(
        "threshold",
        "true_positives",
        "false_positives",
        (F.col("true_positives") / ones).alias("true_positive_rate"),
        (F.col("false_positives") / zeros).alias("false_positive_rate"),
        (F.col("won") / (ones * zeros)).alias("area"),
    )


def nonpositive_count(scored: DataFrame, prediction: str = "prediction") -> int:
    """Predictions at or below zero (zero included)."""
    return int(scored.agg(F.count_if(F.col(prediction) <= 0)).first()[0])


def naive_bayes_weights(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Multinomial naive Bayes with smoothing 1 in closed form, as a table.

    For class c with n_c of n rows (K classes) and d features:
    log_prior = ln((n_c + 1) / (n + K)) and
    log_weight_j = ln((S_cj + 1) / (S_c + d)), S_cj the class's feature sum.
    One grouped pass gives every sum; the rest works on K x d numbers.
    """
    sums = df.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_c"),
        *[F.sum(F.col(f).cast("double")).alias(f"s_{j}") for j, f in enumerate(features)],
    )
    d = len(features)
    cells = sums.select(
        "label",
        "n_c",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(j + 1).alias("slot"), F.lit(f).alias("feature"), F.col(f"s_{j}").alias("s_cj"))
                    for j, f in enumerate(features)
                ]
            )
        ),
    )
    everything = Window.partitionBy()
    per_class = Window.partitionBy("label")
    return cells.select(
        F.col("label").cast("int").alias(label),
        F.col("slot").cast("int"),
        "feature",
        F.log(
            (F.col("n_c") + 1)
            / (F.sum("n_c").over(everything) / F.lit(d) + F.size(F.collect_set("label").over(everything)))
        ).alias("log_prior"),
        F.log((F.col("s_cj") + 1) / (F.sum("s_cj").over(per_class) + F.lit(d))).alias("log_weight"),
    )


def probability_of(class_index: int, column: str = "probability") -> Column:
    """One class's probability out of a probability vector column."""
    return vector_to_array(F.col(column))[class_index]
