"""Headed CSV folders: lossless round trips and protected run folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablecast.plans.passengers import roundtrip_csv


def test_roundtrip_keeps_quotes_spaces_empties_and_nulls(spark):
    # Made-up rows with every awkward kind of text.
    rows = [
        (1, 'Sur, Mr. A "Kit"', " lead", "trail ", None, 1.5),
        (2, 'D ""x"", Mr. E', "", "a,b", "x", None),
        (3, "line\nbreak", "Åse Ørsted", '"', "\r\n", -0.0),
        (4, None, None, None, None, float("nan")),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, a string, b string, c string, f double")
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = roundtrip_csv(df, folder)
    assert back.schema == df.schema
    got = sorted(back.collect(), key=lambda r: r.id)
    for g, w in zip(got, rows):
        for x, y in zip(tuple(g), w):
            if isinstance(y, float) and y != y:
                assert x != x
            else:
                assert x == y


def test_text_that_looks_like_numbers_or_dates_stays_text(spark):
    df = spark.createDataFrame([(1, "007", "2020-01-01"), (2, "12", "2021-02-03")], "id bigint, code string, day string")
    back = roundtrip_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
