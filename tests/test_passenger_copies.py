"""People under two ids against a comparison of all pairs."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import pytest

from tablecast.plans.passengers import possible_same_passengers, same_people


def _edits(a: str, b: str) -> int:
    """0 for equal names, 1 for names one edit apart, 2 for all others."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    rest = a[start + 1 :] if len(a) == len(b) else a[start:]
    return 1 if b[start + 1 :] == rest else 2


def _expected(rows) -> set[tuple]:
    by_age, found = defaultdict(set), {}
    for key, name, age in rows:
        name = " ".join((name or "").lower().split())
        if name and age is not None and age == age:
            by_age[age].add((key, name))
    for people in by_age.values():
        for (a, name), (b, other) in itertools.combinations(people, 2):
            if a != b and (edits := _edits(name, other)) < 2:
                pair = min(a, b), max(a, b)
                found[pair] = min(edits, found.get(pair, 1))
    return {(*pair, edits) for pair, edits in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_match_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    tables = [spark.read.parquet(f"{base}/passengers_{t}.parquet").select("PassengerId", "Name", "Age") for t in ("train", "score")]
    rows = [tuple(r) for table in tables for r in table.collect()]
    found = possible_same_passengers(spark, base).collect()
    assert {tuple(r) for r in found} == _expected(rows) and len(found) == len(set(found))


def test_edits_of_names(spark):
    # Names made up for the test.
    names = ["Doe, Mr. Jo", "doe,  mr. jo ", "Doe, Mr. Joe", "Doe, Mr. Jon", "Doé, Mr. Jo", "oDe, Mr. Jo", "a", "", "b", None, "aa", "aaa"]
    rows = [(i, name, 30.0) for i, name in enumerate(names)] + [(20, "a", None), (21, "a", float("nan")), (22, "a", 31.0), (6, "a", 30.0)]
    found = same_people(spark.createDataFrame(rows, "PassengerId long, Name string, Age double")).collect()
    assert {tuple(r) for r in found} == _expected(rows) and (0, 1, 0) in {tuple(r) for r in found}


def test_unfolded_names_are_not_broadcast(spark):
    # Names made up for the test. The table is small, but each name has as many short forms as characters.
    people = spark.range(2).selectExpr("id AS PassengerId", "concat('Doe, Mr. Jo', id) AS Name", "double(id) AS Age")
    assert "Broadcast" not in same_people(people)._jdf.queryExecution().sparkPlan().toString()
