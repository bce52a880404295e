"""Values of previews, profiles, encodings and fit diagnostics against plain Python versions."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import numpy as np
import pytest
from tablecast.plans import houses, passengers, survival
from tablecast.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("report, table, key", [
    (passengers.passenger_preview, "passengers_train", "PassengerId"),
    (houses.house_preview, "houses_train", "Id"),
])
def test_previews_hold_the_smallest_keys(spark, base, report, table, key):
    rows = report(spark, base).collect()
    everything = read_table(spark, base, table).collect()
    assert [r[key] for r in rows] == sorted(r[key] for r in everything)[:10]
    assert all(r in everything for r in rows)


def test_passenger_profile_sections(spark, data_root):
    base = os.path.join(data_root, "odd")
    sections: dict[str, list] = {}
    for r in passengers.passenger_profile(spark, base).collect():
        sections.setdefault(r.section, []).append(r)

    def expect(section, frame, columns=("key", "rows", "value")):
        assert_same_rows([[r[c] for c in columns] for r in sections.pop(section)], frame.collect())

    expect("rate_by_title", passengers.survival_rate_by_title(spark, base))
    for name in ("class", "port", "sex", "family", "fare"):
        rates = getattr(passengers, f"survival_rate_by_{name}")(spark, base)
        key, rate = rates.columns
        expect(f"rate_by_{name}", rates.selectExpr(f"string({key})", rate), ("key", "value"))
    expect("port_counts", passengers.port_counts(spark, base), ("key", "rows"))
    expect("title_counts", passengers.title_frequency(spark, base), ("key", "rows"))
    expect("binned_fare_rate", passengers.binned_fare_survival(spark, base).selectExpr(
        "string(bin_start)", "rows", "rate_unweighted"))
    expect("age_histogram", passengers.age_histogram_by_outcome(spark, base).selectExpr(
        "concat_ws(':', bin_start, Survived)", "cnt"), ("key", "rows"))
    summary = {r.column: r for r in passengers.passenger_column_summary(spark, base).collect()}
    for r in sections.pop("summary"):
        assert r.rows == summary[r.key].non_null
        assert json.loads(r.detail)["max_text"] == summary[r.key].max_text
    preview = sections.pop("preview")
    assert len(preview) == 10 and all(str(json.loads(r.detail)["PassengerId"]) == r.key for r in preview)
    assert not sections


def test_holdout_accuracy_counts_both_parts(spark, base):
    found = survival.survival_holdout_accuracy(spark, base).first()
    parts = Counter(r.in_train for r in passengers.survival_split(spark, base).collect())
    assert (found.train_rows, found.test_rows) == (parts[True], parts[False])
    assert 0.5 < found.test_accuracy <= 1 and 0.5 < found.train_accuracy <= 1
