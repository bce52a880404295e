"""The search for near-duplicate vectors against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tablecast.llm import embedding_dedup
from tablecast.llm.embedding_dedup import near_duplicate_vectors


def _pairs(count: int, length: int, seed: int) -> np.ndarray:
    """``count`` pairs of vectors with a cosine of 0.91, each pair far from all others."""
    make = np.random.default_rng(seed)
    first, side = make.standard_normal((2, count, length))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return np.concatenate([first, 0.91 * first + np.sqrt(1 - 0.91**2) * side])


def _right(spark, vectors: list[np.ndarray]) -> float:
    """The share of vectors whose number of links is that of brute force."""
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array([v.tolist() for v in vectors])})
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(table)).collect()}
    expected = []
    for length in dict.fromkeys(map(len, vectors)):
        rows = np.array([v for v in vectors if len(v) == length])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        expected += (np.count_nonzero(rows @ rows.T >= 0.9, axis=1) - 1).tolist()
    return np.mean([found[i] == n for i, n in enumerate(expected)])


def test_a_large_group_does_not_hide_lost_pairs(spark):
    make = np.random.default_rng(1)
    group = make.standard_normal(64) + 0.1 * make.standard_normal((900, 64))
    assert _right(spark, [*group, *_pairs(1500, 64, 2)]) >= 0.99


def test_the_search_fails_if_it_misses_links(spark, monkeypatch):
    empty = spark.createDataFrame([], "a long, b long, cosine double")
    monkeypatch.setattr(embedding_dedup, "_neighbours_by_projection", lambda *_: empty)
    monkeypatch.setattr(embedding_dedup, "MAX_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="0.000 of the links"):
        _right(spark, list(_pairs(50, 32, 3)))


def test_pairs_far_from_all_others_are_found(spark):
    assert _right(spark, list(_pairs(4500, 32, 3))) >= 0.98


def test_vectors_of_each_length_are_compared(spark):
    assert _right(spark, [*_pairs(30, 16, 4), *_pairs(20, 24, 5)]) == 1
