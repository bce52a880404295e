"""Corpus operators against brute force and exact round trips, on rows made up for the tests.

The rows hold NULLs, blank and repeated texts, repeated ids, and extra columns
with the names that the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecast.llm.common import components
from tablecast.llm.embedding_dedup import near_duplicate_vectors
from tablecast.llm.language_id import fit_languages, identify_languages
from tablecast.llm.licences import find_licences
from tablecast.llm.mixing import mix, mixing_plan
from tablecast.llm.quality import RULES, judge
from tablecast.llm.sharding import balanced_shards
from tablecast.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from tablecast.llm.substring_dedup import remove_repeats
from tablecast.llm.warc import index_archives, look_up, url_key, write_archives
from tablecast.llm.word_bpe import decode_documents, encode_documents
from tablecast.runtime import fresh_dir

SCHEMA = "doc_id long, text string, source string, lang string, key string, fingerprint int, document string, row_hash int"


def _texts() -> list[str | None]:
    """Made-up texts with shared passages and near copies."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=45))
    texts += [f"{texts[i]}\n{passage}\t{texts[i + 1]}" for i in range(8)]
    long = " ".join(pick.choices(words, k=3000))
    near = long.split(" ")
    near[5] = "changed"
    texts += [long, " ".join(near), long]
    return [*texts, None, None, "", " \n ", "word", "Ünï çödé — “quotes” 日本語 <|endoftext|> it's  12,5", "same " * 200]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(i, t, ["b", "a", None][i % 3], "en", "k", 1, "d", 2) for i, t in enumerate(texts)]
    return [*made, made[4], made[4], (7, "another text with a used id", "a", None, None, None, None, None), (None, "no id", "c", "en", "k", 1, "d", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    folder = fresh_dir(spark, "test-docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(nodes, linked):
    """Smallest reachable node of each node, by brute force."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: 0 if n < 50 else 100 for n in {*range(41), *range(100, 160)}}


def test_links_lose_no_pair_of_fingerprints(spark):
    pick = random.Random(1)
    base = [pick.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << i for i in pick.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_visitors_of_anchors_are_not_broadcast(spark):
    # Few fingerprints look small to the planner, but each visits up to 34 anchors.
    plan = near_links(spark.range(2).toDF("fingerprint"))._jdf.queryExecution().sparkPlan()
    assert "Broadcast" not in plan.toString()


def test_kept_documents_are_not_broadcast(docs):
    # There is one for nearly every document, so a plan that adapts to a small table must not send them round.
    kept = drop_near_duplicates(docs)
    assert kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_simhash_groups(docs, rows, empty):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], plain(r[1])) for r in rows]
    assert [p for _, p in prints] == [fingerprint((r[1] or "").encode(), 3) for r in rows]
    label = _groups({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    first = defaultdict(list)
    for doc_id, p in prints:
        first[label[p]] += [doc_id] if doc_id is not None else []
    found = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
    assert found == Counter((d, p, min(first[label[p]], default=None)) for d, p in prints)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)
    assert near_duplicates(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    texts = [(r[1] or "").encode().split() for r in rows]
    windows = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    expected = Counter()
    for row, words in zip(rows, texts):
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[row[0], len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = remove_repeats(docs).collect()
    assert Counter(
        (r.document.doc_id, sum(p.words for p in r.removed), b" ".join(r.kept_text.encode().split())) for r in found
    ) == expected
    assert any(key[1] for key in expected) and remove_repeats(empty).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, rows, empty):
    plan = mixing_plan(docs).collect()
    assert len(plan) == len(rows)
    by_source = defaultdict(list)
    for r in plan:
        taken = sum(d.words for d in r.draws)
        assert taken <= 2 * r["size"]
        by_source[r.source].append((r["size"], taken, r.target, r.source_size))
    for found in by_source.values():
        assert sum(f[0] for f in found) == found[0][3]
        assert abs(sum(f[1] for f in found) - found[0][2]) <= 1 and found[0][2] <= 2 * found[0][3]
    total = sum(len((r[1] or "").encode().split()) for r in rows)
    assert sum(f[0][2] for f in by_source.values()) == pytest.approx(1.5 * total)
    again = mixing_plan(docs.repartition(5)).collect()
    assert Counter(map(str, again)) == Counter(map(str, plan))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").encode().split()) for r in mixed.collect())
    assert words == sum(d.words for r in plan for d in r.draws)
    assert mix(empty).count() == 0 and mixing_plan(empty).count() == 0


def test_mixed_documents_lie_together_by_shard(docs):
    plan = mixing_plan(docs, share=0.6, shards=4).where("size(draws) = 1 AND draws[0].words = size").collect()
    shard = {r.doc_id: r.draws[0].shard for r in plan}
    order = [shard[r.doc_id] for r in mix(docs, share=0.6, shards=4).collect() if r.doc_id in shard]
    assert order == sorted(order) and len(set(order)) == 4


def test_copies_stay_in_one_shard(spark):
    rows = [(i, f"text {i % 90}" if i < 450 else "common") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for whole, split in ((1.0, {"common"}), (0.0, None)):
        shards = defaultdict(set)
        for r in balanced_shards(docs, 4, whole_group=whole).collect():
            shards[rows[r.doc_id][1]].add(r.shard)
        cut = {text for text, found in shards.items() if len(found) > 1}
        assert cut == split if split else "common" in cut


def test_shards_are_balanced_and_gapless(docs, rows, empty):
    found = balanced_shards(docs, 4).collect()
    assert len(found) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    largest = max(r["size"] for r in found)
    assert all(abs(s - sum(sizes.values()) / 4) <= largest for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(sizes.values()) == sum(len((r[1] or "").encode()) + 1 for r in rows)
    assert balanced_shards(empty).count() == 0


def test_tokens_match_the_tokenizer_and_decode_to_the_text(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids
        expected[r[0], np.array(ids, "<u4").tobytes(), r[1] or ""] += 1
    # A head table of a few words leaves most words to the join.
    for head in (3, 100_000):
        found = decode_documents(encode_documents(docs, path, head_words=head), path).collect()
        assert Counter((r.doc_id, bytes(r.ids), r.text) for r in found) == expected
    assert encode_documents(empty, path).count() == 0


def test_languages_on_held_out_texts(spark, data_root, docs, empty):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    seen = F.col("doc_id") % 3 > 0
    found = identify_languages(table.where(~seen), fit_languages(table.where(seen)))
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("document.lang")), F.count("*")).first()
    assert right >= 0.97 * total
    unreadable = identify_languages(docs, fit_languages(docs)).where("document.text IS NULL OR trim(document.text) = ''")
    assert {(r.lang_pred, r.score) for r in unreadable.collect()} == {("und", 0.0)}
    assert fit_languages(empty) is None and {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_every_language_keeps_its_share_of_the_sample(spark):
    texts = [(f"{letter * (2 + i % 5)} {letter}{i}", letter) for letter in "abcdef" for i in range(100)]
    table = spark.createDataFrame([*texts, *[("gg g", "g")] * 500], "text string, lang string").coalesce(1)
    assert fit_languages(table, per_language=50, rows=60).languages == list("abcdefg")


def test_quality_verdict_does_not_depend_on_the_order(docs, rows, empty):
    found = [Counter(map(str, judge(docs, order).collect())) for order in (None, list(RULES), list(RULES)[::-1])]
    assert found[0] == found[1] == found[2] and sum(found[0].values()) == len(rows)
    repeated = judge(docs.where("text LIKE 'same same%'")).first()
    assert (repeated.n_words, repeated.n_repeat_words, repeated.base_failed, repeated.kept) == (200, 200, True, False)
    assert judge(empty).count() == 0


def test_licences_in_lines_and_paragraphs(spark):
    texts = [
        "Some words.\nReleased under the MIT license\nMore words.",
        "licensed under the apache license, version 2.0",
        "We talked about a license for fishing under the bridge.",
        "",
        None,
    ]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(0, "MIT"), (1, "Apache-2.0")]


def test_archives_give_back_every_page(spark):
    pages = [(i, f"https://www.site{i % 5}.example/p?{i}", f"<p>{i % 40}</p>" * (i % 40)) for i in range(300)]
    pages += [(300, None, "no url"), (301, "not a url [", None), (302, "http://x.example/", "é" * 9_000_000), (303, "http://x.example/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives, index = fresh_dir(spark, "test-warc"), fresh_dir(spark, "test-index")
    write_archives(table, archives)
    found = {r.page_id: r for r in look_up(table, index_archives(spark, archives, index)).collect()}
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    assert len(found) == len(pages)
    for page, _, html in pages:
        source = first[html or ""]
        assert (found[page].record_type, found[page].refers_to) == (("response", None) if source == page else ("revisit", source))
        assert hashlib.sha1(found[source].payload).digest() == hashlib.sha1((html or "").encode()).digest()
    assert url_key("http://www.Example.org:80/a b#top") == "org,example)/a%20b"


def test_vector_links_match_brute_force(spark):
    make = np.random.default_rng(5)
    centres = make.standard_normal((30, 16))
    vectors = np.concatenate([make.standard_normal((300, 16)), *(c + 0.15 * make.standard_normal((20, 16)) for c in centres)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, None), (1003, [0.0] * 16), (1004, [None] * 16), (1005, [float("nan")] * 16), (1006, [1.0])]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 1002}
    ids = list(good)
    near = np.array(list(good.values())) @ np.array(list(good.values())).T >= 0.9
    links = dict(zip(ids, near.sum(axis=1) - 1))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].n_links == links[i] for i in ids) >= 0.99 * len(ids)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(1002, 1007))
    assert found[1001].component_id <= 5
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
