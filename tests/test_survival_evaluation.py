"""Saved models, ROC points and feature importance against plain versions."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecast.operators.models import roc_curve
from tablecast.operators.rows import with_running_totals
from tablecast.plans import survival, survival_evaluation as evaluation
from tablecast.runtime import fresh_dir
from tablecast.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_running_totals_over_many_partitions(spark):
    rows = spark.range(0, 1000, 1, 7).select("id", (F.col("id") % 13).alias("n"))
    found = {r.id: r.total for r in with_running_totals(rows, F.desc("id"), {"total": "n"}).collect()}
    totals = itertools.accumulate(i % 13 for i in reversed(range(1000)))
    assert found == dict(zip(reversed(range(1000)), totals))


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7), (1, 0.9)],
        [(1, 0.2), (1, 0.4)],
        [(0, 0.2), (0, 0.2)],
        [(1, 0.5), (0, 0.5)],
        [],
    ],
)
def test_roc_matches_all_pairs(spark, rows):
    found = {r.threshold: r for r in roc_curve(spark.createDataFrame(rows, "y int, p double"), "y", "p").collect()}
    ones, zeros = [p for y, p in rows if y], [p for y, p in rows if not y]
    assert set(found) == {p for _, p in rows}
    pairs = [(a > b) + (a == b) / 2 for a in ones for b in zeros]
    for t, row in found.items():
        caught, alarms = sum(p >= t for p in ones), sum(p >= t for p in zeros)
        assert (row.true_positives, row.false_positives) == (caught, alarms)
        assert row.true_positive_rate == (caught / len(ones) if ones else None)
        assert row.false_positive_rate == (alarms / len(zeros) if zeros else None)
        assert row.area is None if not pairs else math.isclose(row.area, sum(pairs) / len(pairs))


def test_roc_of_the_forest(spark, base):
    points = sorted(evaluation.survival_roc_curve(spark, base).collect(), key=lambda r: -r.threshold)
    assert (points[-1].true_positive_rate, points[-1].false_positive_rate) == (1, 1)
    corners = [(0.0, 0.0), *[(r.false_positive_rate, r.true_positive_rate) for r in points]]
    under = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(corners, corners[1:]))
    assert math.isclose(points[0].area, under, abs_tol=1e-9) and under >= 0.75


def test_shuffling_keeps_every_value(spark):
    rows = [(i, i % 3, None if i % 5 == 0 else str(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, a int, b string").repartition(5)
    found = evaluation.with_shuffled(df, ["id", "a", "b"]).collect()
    assert Counter((r.id, r.a, r.b) for r in found) == Counter(rows)
    assert Counter(tuple(r.shuffled) for r in found) == Counter(rows)
    assert sum(r.id == r.shuffled.id for r in found) < 20


def test_sex_matters_most(spark, base):
    found = {r.feature: r for r in evaluation.survival_feature_importance(spark, base).collect()}
    assert list(found) == evaluation.INPUTS
    assert len({r.accuracy for r in found.values()}) == 1 and found["Sex"].accuracy >= 0.68
    assert max(found.values(), key=lambda r: r.loss).feature == "Sex" and found["Sex"].loss >= 0.1
    test = survival.survival_holdout_accuracy(spark, base).first().test_accuracy
    assert math.isclose(found["Sex"].accuracy, test, abs_tol=1e-12)


def test_a_column_of_one_value_costs_nothing(spark, base):
    model, rows = evaluation.fitted_and_held_out(read_table(spark, base, "passengers_train"))
    found = {r.feature: r.loss for r in evaluation.feature_importance(model, rows.withColumn("Sex", F.lit("male"))).collect()}
    assert found["Sex"] == 0
    assert {r.loss for r in evaluation.feature_importance(model, rows.limit(0)).collect()} == {None}


def test_saved_model_scores_like_the_fitted_one(spark, base):
    model = survival.fit_logistic(read_table(spark, base, "passengers_train"))
    folder = fresh_dir(spark, "models", "test")
    survival.save_model(model, spark, folder)
    with pytest.raises(FileExistsError):
        survival.save_model(model, spark, folder)
    score = read_table(spark, base, "passengers_score")
    fitted = model.transform(score).select("PassengerId", survival.probability_of(1).alias("probability"))
    saved = survival.score_with_saved(folder, score)
    expected = Counter((r.PassengerId, r.probability, int(r.probability > 0.5)) for r in fitted.collect())
    assert Counter(map(tuple, saved.collect())) == expected
    some = survival.score_with_saved(folder, score.where("PassengerId % 3 = 0")).collect()
    assert some and not Counter(map(tuple, some)) - expected
