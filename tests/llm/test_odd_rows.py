"""Statistics, licences, archives and vectors on NULLs, repeated rows, clashing columns and empty tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecast.llm import warc
from tablecast.llm.embedding_dedup import near_duplicate_vectors
from tablecast.llm.licences import NOTICES, Templates, find_licences, standard_templates, word_pairs
from tablecast.llm.quality import judge
from tablecast.llm.substring_dedup import remove_repeats
from tablecast.llm.warc import index_archives, look_up, write_archives
from tablecast.runtime import fresh_dir


def _statistics(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows, one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_statistics_match_brute_force(spark):
    pick = random.Random(2)
    alphabet = ["a", "bb", "é", "日本", "#x", "<b>", " ", " y", "\x1c", "😀", "\0"]
    texts = ["".join(pick.choice(alphabet) + pick.choice(" \n\t\x0b\r") for _ in range(pick.randint(0, 60))) for _ in range(200)]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", "\n\n", "one two three four five " * 3000])]
    rows += [rows[3], (None, "no id", None, None)]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.doc_id, *[r[c] for c in columns]) for r in found) == Counter((r[0], *_statistics(r[1])) for r in rows)
    assert not any(r.kept for r in found if r.base_failed)


def test_ordinary_texts_of_many_scripts_are_kept(spark):
    texts = [
        "Вчера в городе прошла встреча министров стран НАТО и NATO, на которой обсуждали новые планы и общий бюджет союза.",
        "Το νέο σχολείο της πόλης άνοιξε χθες το πρωί και οι μαθητές γνώρισαν τους δασκάλους τους στην αυλή.",
        "افتتحت المدينة صباح أمس مدرسة جديدة وتعرف التلاميذ على معلميهم في الساحة قبل بداية الدرس الأول.",
        "昨天上午， 城里的新学校正式开学了， 学生们在操场上见到了自己的老师。 校长说， 今年一共有三百名新生。 "
        "下午， 家长们参观了教室和图书馆， 大家都很高兴。 晚上， 学校还举办了一场音乐会。",
        "เมื่อวานนี้โรงเรียนใหม่ของเมือง เปิดเรียนวันแรก นักเรียนได้พบครู ที่สนามหญ้า ผู้ปกครอง เข้าชมห้องเรียน และห้องสมุด ทุกคนมีความสุข มาก ในตอนเย็น มีงานดนตรี",
    ]
    rows = [*enumerate(texts), (9, "ЭТО ОЧЕНЬ ГРОМКИЙ ТЕКСТ, КОТОРЫЙ НАПИСАН ОДНИМИ ТОЛЬКО БОЛЬШИМИ БУКВАМИ БЕЗ ВСЯКОЙ ПРИЧИНЫ")]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))


def test_licences_of_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, notice, "x", 0.5), (1, notice, "x", 0.5), (None, notice, None, None), (2, None, "x", 1.0), (3, "word " * 100_000 + "\n" + notice, "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string, score double")
    found = sorted((r.doc_id or 0, r.licence, r.score) for r in find_licences(docs).collect())
    assert found == [(i, "MIT", 1.0) for i in (0, 1, 1, 3)]
    assert find_licences(docs.limit(0)).isEmpty()


def test_licences_inside_other_text():
    known = Templates(standard_templates(), 0.8)
    mit = NOTICES["MIT"][-1].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    found = {
        "Copyright 2020 Acme Inc. All rights reserved.": {"LicenseRef-all-rights-reserved": 1.0},
        "The code in this repository is released under the MIT License.": {"MIT": 1.0},
        f"{'Other words before it. ' * 90}\n\n{mit}\n\nAnd after.": {"MIT": 1.0},
        f"See here: {NOTICES['CC-BY-NC-4.0'][1]} Thanks to all.": {"CC-BY-NC-4.0": 1.0},
        "All rights were given; places are reserved.": {},
    }
    assert {text: known.scan(text.encode()) for text in found} == found


def test_every_notice_has_its_own_licence():
    known = Templates(standard_templates(), 0.8)
    for name, versions in NOTICES.items():
        for text in versions:
            assert known.scan(f"Some words. {text} More words.".encode()) == {name: 1.0}
    assert known.scan(b"This work is licensed under the GNU General Public License, version 2.") == {"GPL-2.0-only": 1.0}
    share_alike = b"This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    assert known.scan(share_alike) == {"CC-BY-SA-4.0": 1.0}


def test_full_texts_are_not_taken_for_the_notices_in_them():
    known = Templates(standard_templates(), 0.8)
    long_texts = {name: versions[-1] for name, versions in standard_templates().items() if len(versions[-1]) > 5000}
    assert len(long_texts) == 9
    for name, text in long_texts.items():
        assert known.scan(text.encode()) == {name: 1.0}
        # Wrapped anew, with every 40th word changed, inside other text that is made up for the test.
        words = ["changed" if i % 40 == 39 else word for i, word in enumerate(text.split())]
        found = known.scan(("Some words before. " * 50 + " ".join(words) + "\n\nSome after.").encode())
        assert list(found) == [name] and found[name] > 0.9


def test_licence_coefficients_match_brute_force():
    pick = random.Random(5)
    for _ in range(300):
        words = lambda n: [pick.choice("abcdef") for _ in range(n)]
        template, text = words(pick.randint(2, 9)), words(pick.randint(0, 25))
        wanted = word_pairs(" ".join(template).encode())
        longest = math.ceil(len(wanted) * 1.5)  # more pairs can't reach 0.8
        spans = [(i, j) for i in range(len(text)) for j in range(i + 2, len(text) + 1) if j - i - 1 <= longest or j - i == len(text)]
        pairs = [word_pairs(" ".join(text[i:j]).encode()) for i, j in spans]
        best = max((2 * len(p & wanted) / (len(p) + len(wanted)) for p in pairs), default=0)
        expected = {"made up": best} if best >= 0.8 else {}
        assert Templates({"made up": [" ".join(template)]}, 0.8).scan(" ".join(text).encode()) == expected


def _archived(spark, pages):
    archives, index = fresh_dir(spark, "test-warc"), fresh_dir(spark, "test-index")
    write_archives(pages, archives)
    return look_up(pages, index_archives(spark, archives, index)).collect()


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a", 1), (2, "http://a.example/", None, None, None), (3, "http://a.example/", "<p>", "b", 2)]])
def test_archives_of_few_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string, payload int")
    found = {r.page_id: (r.record_type, r.refers_to) for r in _archived(spark, pages)}
    expected = {1: ("response", None), 2: ("revisit", 1), 3: ("response", None)}
    assert found == {i: expected[i] for i, *_ in rows}


def test_passages_of_many_identical_rows(spark):
    text = " ".join(f"w{i % 97}x{i}" for i in range(120))
    rows = spark.range(10_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    found = remove_repeats(rows.unionByName(spark.createDataFrame([(2, f"own {text[:200]}")], rows.schema)))
    left = found.groupBy("kept_text", F.size("removed").alias("passages")).count().collect()
    assert {(r.kept_text, r.passages, r["count"]) for r in left if r.passages} == {("", 1, 10_000)} and len(left) == 2


def _long_urls(count):
    return [(i, f"http://long.example/{'x' * 3970}/{i}", f"<p>{i}</p>") for i in range(count)]


@pytest.mark.parametrize("entries, lines", [(50_000, 3000), (5, 20)])
def test_archives_of_long_and_malformed_urls(spark, monkeypatch, entries, lines):
    monkeypatch.setattr(warc, "DIRECTORY_ENTRIES", entries)
    monkeypatch.setattr(warc, "BLOCK_LINES", lines)
    rows = _long_urls(12_000 if lines == 3000 else 900)
    rows += [(20_000, "not a url [\n", "a"), (20_001, "http://a.example/x\r\n", "b"), (20_002, "a\tb c", "c"), (20_003, "", "d")]
    rows += [(None, "http://a.example/", "e"), (None, "http://a.example/", "f"), (None, None, "f"), (None, "http://b.example/", "<p>7</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r.page_id, r.refers_to, r.payload.decode()) for r in _archived(spark, pages)]
    expected = [(i, None, html) for i, _, html in rows[:-1]] + [(None, 7, "")]
    assert Counter(found) == Counter(expected)


def test_archives_in_a_folder_with_a_space(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "text")], "page_id long, url string, html string")
    archives, index = fresh_dir(spark, "test warc 100%"), fresh_dir(spark, "test index")
    write_archives(pages, archives)
    assert [r.payload for r in look_up(pages, index_archives(spark, archives, index)).collect()] == [b"text"]
    assert warc._uri("s3a://bucket/a b") == "s3://bucket/a%20b" and warc._uri("file:/a/b") == "file:///a/b"


def test_vectors_with_clashing_columns_and_repeated_rows(spark):
    rows = [(1, [1.0, 0.0], 5, 6, "x"), (1, [1.0, 0.0], 5, 6, "x"), (2, [1.0, 0.1], 5, 6, "x"), (3, [0.0, 1.0], None, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, a long, component long, label string")
    found = near_duplicate_vectors(table).collect()
    assert len(found) == 4 and Counter(r.component_id for r in found) == {1: 3, 3: 1}
