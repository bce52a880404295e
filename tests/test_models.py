"""Fitted models against closed forms and brute-force NumPy versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from tablecast.operators.features import (
    HOUSE_INT_COLUMNS,
    PASSENGER_FEATURES,
    derive_passenger_features,
    feature_assembler,
)
from tablecast.plans import passengers, survival
from tablecast.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def passenger_matrix(spark, base, table="passengers_train"):
    pdf = passengers.passenger_feature_vectors(spark, base).toPandas()
    return np.array(pdf["features"].tolist(), dtype=float), pdf


def test_bayes_weights_match_spark_naive_bayes(spark, base):
    weights = survival.survival_bayes_weights(spark, base).toPandas()
    df = feature_assembler(PASSENGER_FEATURES).transform(derive_passenger_features(read_table(spark, base, "passengers_train")))
    model = NaiveBayes(labelCol="Survived", smoothing=1.0, modelType="multinomial").fit(df)
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    for r in weights.itertuples():
        assert math.isclose(r.log_prior, pi[r.Survived], rel_tol=1e-9)
        assert math.isclose(r.log_weight, theta[r.Survived, r.slot - 1], rel_tol=1e-9)
    assert len(weights) == 20


def _ridge(X, y, lam):
    """Brute-force ridge with the standardized penalty; constant columns get weight 0."""
    mu, my = X.mean(0), y.mean()
    sd = X.std(0)
    keep = sd > 0
    Xc = X[:, keep] - mu[keep]
    yc = y - my
    n = len(y)
    A = Xc.T @ Xc / n + (lam / y.std()) * np.diag(sd[keep] ** 2)
    w_keep = np.linalg.solve(A, Xc.T @ yc / n)
    w = np.zeros(X.shape[1])
    w[keep] = w_keep
    return my - mu @ w, w


def _house_design(pdf, levels):
    onehot = np.array([[1.0 if str(v) == lv else 0.0 for lv in levels] for v in pdf["MSSubClass"]]).reshape(len(pdf), len(levels))
    nums = pdf[[f"{c}_INT" for c in HOUSE_INT_COLUMNS] + ["RemodAdd"]].to_numpy(dtype=float)
    return np.hstack([onehot, nums])


def _levels(pdf):
    counts = pdf["MSSubClass"].astype(str).value_counts()
    return sorted(counts.index, key=lambda lv: (-counts[lv], lv))


def test_logistic_scores_reach_the_minimizer(spark, base):
    X, _ = passenger_matrix(spark, base)
    y = read_table(spark, base, "passengers_train").select("Survived").toPandas()["Survived"].to_numpy(float)
    s = X.std(0, ddof=1)
    keep = s > 0
    Z = np.hstack([np.ones((len(y), 1)), X[:, keep]])
    pen = np.concatenate([[0.0], 1e-6 * s[keep] ** 2])
    beta = np.zeros(Z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ beta))
        grad = Z.T @ (p - y) / len(y) + pen * beta
        hess = (Z * (p * (1 - p))[:, None]).T @ Z / len(y) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    scores = survival.survival_logistic_scores(spark, base).toPandas()
    score_df = read_table(spark, base, "passengers_score")
    Xs = np.array(
        feature_assembler(PASSENGER_FEATURES)
        .transform(derive_passenger_features(score_df))
        .select(F.col("features"))
        .toPandas()["features"]
        .apply(lambda v: v.toArray())
        .tolist()
    )
    want = 1 / (1 + np.exp(-(beta[0] + Xs[:, keep] @ beta[1:])))
    assert len(scores) == len(Xs)
    assert np.allclose(scores["probability"].to_numpy(), want, atol=1e-4)


def test_survival_job_laws_and_quality(spark, base):
    run = survival.run_survival_job(spark, base, "rf")
    out = run.output
    ids = sorted(r.PassengerId for r in out.collect())
    want = sorted(r.PassengerId for r in read_table(spark, base, "passengers_score").select("PassengerId").collect())
    assert ids == want
    assert {r.Survived for r in out.select("Survived").distinct().collect()} <= {0, 1}
    assert run.test_accuracy >= 0.68


@pytest.mark.parametrize("kind", ["lr", "dt", "nb"])
def test_other_classifiers_export_one_row_per_record(spark, base, kind):
    run = survival.run_survival_job(spark, base, kind)
    assert run.output.count() == read_table(spark, base, "passengers_score").count()
    if kind != "nb":
        assert run.test_accuracy >= 0.68


def test_model_comparison_has_four_models(spark, base):
    rows = {r.model: r for r in survival.survival_model_comparison(spark, base).collect()}
    assert set(rows) == {"lr", "dt", "rf", "nb"}
    for kind in ("lr", "dt", "rf"):
        assert rows[kind].test_accuracy >= 0.68


def test_survival_jobs_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    score_ids = sorted(r.PassengerId for r in read_table(spark, odd, "passengers_score").select("PassengerId").collect())
    for kind in ("rf", "nb"):
        run = survival.run_survival_job(spark, odd, kind)
        assert sorted(r.PassengerId for r in run.output.collect()) == score_ids
