"""Distances between sources against brute force, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablecast.llm.source_divergence import document_source_divergence, source_divergence, source_term_counts

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int, value string"
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _terms(text: str | None) -> list[str]:
    return _TERM.findall((text or "").translate(_SMALL))


def expected_divergence(rows: list[tuple]) -> set[tuple]:
    """All terms of all pairs, one by one, from (text, lang, source)."""
    documents, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        documents[lang or ""].update(set(_terms(text)))
        uses[lang or ""][source or ""].update(_terms(text))
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    found = set()
    for lang, sources in uses.items():
        kept = [term for term, n in documents[lang].items() if n >= 10]

        def shares(counts: Counter) -> list[int]:
            size = sum(counts[term] for term in kept) + 2 * len(kept)
            return [1 + 10**9 * (counts[term] + 2) // size for term in kept]

        usual = shares(sum(sources.values(), Counter()))
        share = {source: shares(counts) for source, counts in sources.items()}
        for source, counts in sources.items():
            pairs = [(-sum(map(distance, share[source], share[x])), x.encode()) for x in sources if x != source]
            terms = [(-distance(p, q), t.encode()) for p, q, t in zip(share[source], usual, kept) if counts[t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, source, part, x.decode(), -value, i + 1) for i, (value, x) in enumerate(items)}
    return found


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    words = ["".join(pick.choices("abcDEFé本", k=pick.randint(1, 5))) for _ in range(150)]
    made = []
    for i in range(400):
        source = pick.choice(["s1", "s2", "é", None, "hot", "hot", "hot"])
        text = pick.choice([" ", "-", "1"]).join(pick.choices(words[: 40 + 100 * (source == "hot")], k=pick.randint(0, 30)))
        made.append((i, text, pick.choice(["en", "de", None]), source, "t", 1, "v"))
    # A language whose terms are all rare, one with a single source, and a source without terms.
    return [*made, (1, "rare", "xx", "a", None, None, None), (1, None, "xx", "b", None, None, None), (2, "one", "yy", "a", "t", 1, "v"), (3, "12 3", "en", "empty", "t", 1, "v"), made[5], made[5]]


def test_divergence_matches_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_divergence(docs).collect()
    assert {tuple(r) for r in found} == expected_divergence([r[1:4] for r in rows]) and len(found) == len(set(found))
    assert source_divergence(docs.limit(0)).isEmpty()


def test_counts_do_not_depend_on_the_number_of_vectorizers(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).fillna("", ["text", "lang", "source"])
    found = [Counter(map(tuple, source_term_counts(docs, vocabulary=size).collect())) for size in (10**6, 20)]
    assert found[0] == found[1] and found[0]


def test_terms_are_counted_in_one_pass(spark, rows):
    passed = spark.sparkContext.accumulator(0)

    def seen(text):
        passed.add(1)
        return text

    docs = spark.createDataFrame(rows, SCHEMA).fillna("", ["text", "lang", "source"])
    assert source_term_counts(docs.withColumn("text", F.udf(seen)("text"))).count()
    assert passed.value == len(rows)


def test_divergence_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang", "source").collect()
    found = document_source_divergence(spark, f"{data_root}/odd")
    assert {tuple(r) for r in found.collect()} == expected_divergence(docs)
