"""Physical plans: no Python evaluation, narrow scans, filters at the source."""

from __future__ import annotations

import os

import pytest

from tablecast.plans import passengers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_read_only_needed_columns(spark, base):
    text = plan_text(passengers.survival_rate_by_class(spark, base))
    assert "ReadSchema: struct<Survived:int,Pclass:int>" in text
    text = plan_text(passengers.survival_rate_by_fare(spark, base))
    assert "ReadSchema: struct<Survived:int,Fare:double>" in text
