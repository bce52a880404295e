"""Toxicity scores on held-out documents and on texts made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tablecast.llm import toxicity
from tablecast.llm.toxicity import fit_toxicity, score_toxicity, sequence_counts, toxic_documents


def test_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    found = toxic_documents(spark, base)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    judged = found.join(labels, "doc_id").where("held_out AND toxic IS NOT NULL")
    row = judged.agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wronged"),
    ).first()
    assert row.caught >= 0.85 and row.wronged <= 0.03


def test_misspelt_words_and_odd_texts(spark):
    pick = random.Random(6)
    plain = ["".join(pick.choices("aeiotnshr", k=pick.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(pick.choices(plain, k=60) + (["blockhead", "nincompoop"] if i % 4 == 0 else [])) for i in range(400)]
    rows = [(i, t, i % 4 == 0, 0.5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_toxic boolean, score double, draw string")
    labels = docs.select("doc_id", F.col("is_toxic").cast("int").alias("toxic"), "score")
    labels = labels.unionByName(spark.createDataFrame([(1, None, 0.1), (None, 1, 0.1), (9999, 1, 0.1)], labels.schema))
    model = fit_toxicity(docs, labels)
    said = " ".join(pick.choices(plain, k=40))
    odd = [(1, f"{said} blokhead ninncompoop"), (2, said), (3, None), (4, ""), (5, " \n"), (5, " \n"), (None, f"{said} " * 3000)]
    found = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    scores = [r.score for r in found]
    assert len(found) == len(odd) and all(0 <= s <= 1 for s in scores)
    assert scores[0] > 0.5 > scores[1] and len(set(scores[2:6])) == 1 and scores[6] < 0.5
    assert score_toxicity(docs.limit(0), model).isEmpty()
    assert fit_toxicity(docs, labels.limit(0)) is None and fit_toxicity(docs.limit(0), labels) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    texts = ["Ünï çödé wörds, and more of them ".encode() * 9, b"", b"a", b"short words here"]
    whole = sequence_counts(texts)
    monkeypatch.setattr(toxicity, "_CHARACTERS", 7)
    assert (sequence_counts(texts) == whole).all()
    # Six characters with both ends of the word: six, five and four sequences.
    assert sequence_counts([b"abcdef"]).sum() == 6 + 5 + 4 and not whole[1].any()
