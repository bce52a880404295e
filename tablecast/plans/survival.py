"""Passenger survival: split, fit, compare classifiers, score and export.

The model is a ``pyspark.ml`` pipeline of the ten derived features, a vector
assembler and one of four classifiers. Training rows are split 70/30 by a
seeded hash of ``PassengerId`` (copies of an id stay together); the model is
fitted on the 70% part and scores the scoring table unchanged.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.columns import binarize_prediction
from tablecast.operators.features import (
    PASSENGER_FEATURES,
    PassengerFeatures,
    derive_passenger_features,
    feature_assembler,
)
from tablecast.operators.models import (
    CLASSIFIER_KINDS,
    DEFAULT_SEED,
    classifier,
    naive_bayes_weights,
    probability_of,
)
from tablecast.operators.rows import split_flag
from tablecast.runtime import exists, fresh_dir
from tablecast.sources.csv_io import export_run, read_csv
from tablecast.sources.tables import read_table

log = logging.getLogger(__name__)

TRAIN = "passengers_train"
SCORE = "passengers_score"
LABEL = "Survived"
KEY = "PassengerId"
SPLIT_SEED = 12345
PART = "in_train"


def survival_pipeline(kind: str) -> Pipeline:
    """Features, assembly and the chosen classifier as one pipeline."""
    return Pipeline(
        stages=[PassengerFeatures(), feature_assembler(PASSENGER_FEATURES), classifier(kind, LABEL, seed=DEFAULT_SEED)]
    )


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """The labelled rows with their side of the split."""
    return df.withColumn(PART, split_flag(KEY, seed))


def holdout_accuracy(model: PipelineModel, split: DataFrame) -> DataFrame:
    """One row: rows and accuracy of the training and held-out parts, one pass."""
    scored = model.transform(split)
    correct = (F.col("prediction") == F.col(LABEL).cast("double")).cast("double")
    train, test = F.col(PART), ~F.col(PART)
    return scored.agg(
        F.count_if(train).cast("long").alias("train_rows"),
        F.count_if(test).cast("long").alias("test_rows"),
        F.avg(F.when(train, correct)).alias("train_accuracy"),
        F.avg(F.when(test, correct)).alias("test_accuracy"),
    )


def predictions(model: PipelineModel, score: DataFrame) -> DataFrame:
    """PassengerId and the 0/1 predicted survival of every scoring row."""
    return model.transform(score).select(KEY, binarize_prediction("prediction").alias(LABEL))


@dataclass
class SurvivalRun:
    model: PipelineModel
    path: str
    train_accuracy: float
    test_accuracy: float
    output: DataFrame


def run_survival_job(
    spark: SparkSession,
    base: str,
    kind: str = "rf",
    out_base: str | None = None,
    run_id: str | None = None,
) -> SurvivalRun:
    """:func:`survival_run` on the passenger tables below ``base``."""
    return survival_run(read_table(spark, base, TRAIN), read_table(spark, base, SCORE), kind, out_base, run_id)


def survival_run(
    train: DataFrame, score: DataFrame, kind: str = "rf", out_base: str | None = None, run_id: str | None = None
) -> SurvivalRun:
    """Fit on the 70% part, report both accuracies, export one prediction per scoring row."""
    spark = train.sparkSession
    split = with_split(train)
    model = survival_pipeline(kind).fit(split.where(F.col(PART)))
    acc = holdout_accuracy(model, split).first()
    log.info("survival %s: training accuracy %s, held-out accuracy %s", kind, acc["train_accuracy"], acc["test_accuracy"])
    preds = predictions(model, score)
    path = export_run(preds, out_base or fresh_dir(spark, "exports", f"survival_{kind}"), run_id)
    log.info("survival %s predictions written to %s", kind, path)
    back = read_csv(spark, path, schema=preds.schema)
    return SurvivalRun(model, path, acc["train_accuracy"], acc["test_accuracy"], back)


def survival_job(spark: SparkSession, base: str) -> DataFrame:
    """Random forest of 20 trees (depth 5): one 0/1 prediction per scoring record."""
    return run_survival_job(spark, base, "rf").output


def survival_job_logistic(spark: SparkSession, base: str) -> DataFrame:
    """The survival job with L2 logistic regression."""
    return run_survival_job(spark, base, "lr").output


def survival_job_tree(spark: SparkSession, base: str) -> DataFrame:
    """The survival job with one Gini decision tree of depth 5."""
    return run_survival_job(spark, base, "dt").output


def survival_job_bayes(spark: SparkSession, base: str) -> DataFrame:
    """The survival job with multinomial naive Bayes."""
    return run_survival_job(spark, base, "nb").output


def survival_holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Forest accuracy on the training and held-out parts of the split."""
    split = with_split(read_table(spark, base, TRAIN))
    model = survival_pipeline("rf").fit(split.where(F.col(PART)))
    return holdout_accuracy(model, split)


def fit_all_classifiers(assembled: DataFrame) -> list[Model]:
    """Every kind of classifier fitted on the same rows, side by side.

    Each writes to columns of its own, ``pred_<kind>`` and so on, so that all can score one table.
    """

    def fit(kind: str) -> Model:
        model = classifier(kind, LABEL).fit(assembled)
        return model.setPredictionCol(f"pred_{kind}").setRawPredictionCol(f"raw_{kind}").setProbabilityCol(f"prob_{kind}")

    with ThreadPoolExecutor(len(CLASSIFIER_KINDS)) as pool:
        return list(pool.map(fit, CLASSIFIER_KINDS))


def survival_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The four classifiers on one split and one feature set, by both accuracies.

    Features are derived and assembled once and persisted for the four fits;
    the four fitted classifiers then score the split side by side, so both
    accuracies of every model come from one aggregation.
    """
    split = with_split(read_table(spark, base, TRAIN))
    assembled = feature_assembler(PASSENGER_FEATURES).transform(derive_passenger_features(split))
    assembled = assembled.select(KEY, LABEL, PART, "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = assembled
        for model in fit_all_classifiers(assembled.where(F.col(PART))):
            scored = model.transform(scored)
        label = F.col(LABEL).cast("double")
        train, test = F.col(PART), ~F.col(PART)
        aggs = []
        for kind in CLASSIFIER_KINDS:
            correct = (F.col(f"pred_{kind}") == label).cast("double")
            aggs += [F.avg(F.when(train, correct)).alias(f"tr_{kind}"), F.avg(F.when(test, correct)).alias(f"te_{kind}")]
        row = scored.agg(*aggs).first()
    finally:
        assembled.unpersist()
    rows = [(kind, row[f"tr_{kind}"], row[f"te_{kind}"]) for kind in CLASSIFIER_KINDS]
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")


def survival_bayes_weights(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes class priors and feature weights over all labelled rows."""
    df = derive_passenger_features(read_table(spark, base, TRAIN))
    return naive_bayes_weights(df, LABEL, PASSENGER_FEATURES)


def fit_logistic(train: DataFrame) -> PipelineModel:
    """Logistic regression on all labelled rows, run until it converges."""
    pipeline = survival_pipeline("lr")
    lr = pipeline.getStages()[-1]
    # Converge to the minimizer rather than stopping at 100 iterations.
    lr.setMaxIter(300).setTol(1e-9)
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"logistic regression did not converge in {lr.getMaxIter()} iterations")
    return model


def survival_logistic_scores(spark: SparkSession, base: str) -> DataFrame:
    """Survival probability of each scoring record from logistic regression on all labelled rows."""
    scored = fit_logistic(read_table(spark, base, TRAIN)).transform(read_table(spark, base, SCORE))
    return scored.select(KEY, probability_of(1).alias("probability"))


def save_model(model: PipelineModel, spark: SparkSession, folder: str) -> None:
    """Save a fitted model with its feature derivation to a folder that must not exist yet."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; a saved model is never overwritten")
    model.save(folder)


def score_with_saved(folder: str, score: DataFrame) -> DataFrame:
    """Survival probability and 0/1 prediction of every row, by the model saved in ``folder``."""
    scored = PipelineModel.load(folder).transform(score).select(KEY, probability_of(1).alias("probability"))
    return scored.withColumn(LABEL, (F.col("probability") > 0.5).cast("int"))


def survival_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the logistic model, then score the scoring records from its folder alone."""
    folder = fresh_dir(spark, "models", "survival")
    save_model(fit_logistic(read_table(spark, base, TRAIN)), spark, folder)
    return score_with_saved(folder, read_table(spark, base, SCORE))


def survival_job_predictions_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Each scoring record's prediction by every classifier, and whether all agree.

    All four are fitted on the same part of the split, side by side, over features derived once.
    """
    train = with_split(read_table(spark, base, TRAIN)).where(PART)
    assembler = feature_assembler(PASSENGER_FEATURES)
    assembled = assembler.transform(derive_passenger_features(train)).select(LABEL, "features")
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_all_classifiers(assembled)
    finally:
        assembled.unpersist()
    scored = assembler.transform(derive_passenger_features(read_table(spark, base, SCORE))).select(KEY, "features")
    for kind, model in zip(CLASSIFIER_KINDS, models):
        scored = model.transform(scored).withColumn(kind, binarize_prediction(f"pred_{kind}"))
    agree = F.least(*CLASSIFIER_KINDS) == F.greatest(*CLASSIFIER_KINDS)
    return scored.select(KEY, "lr", "dt", "rf", "nb", agree.alias("agree"))
