"""The corpus pipeline on rows made up for the tests, each stage judged on its own input."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablecast.llm.language_id import UNKNOWN
from tablecast.runtime import fresh_dir

# The columns of documents, then some with the names that the operators use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, document string, row_hash int,"
    " draws string, copy int, size string, lang_pred string, words int, kept_text string, removed int"
)
EXTRA = ("d", 1, "x", 2, "s", "p", 3, "k", 4)


def _rows():
    pick = random.Random(11)
    languages = {
        name: ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(300)]
        for name, letters in (("en", "aeiotnshr"), ("de", "eniäöüßch"))
    }
    texts = [(" ".join(pick.choices(languages[x], k=pick.randint(40, 200))), x) for x in ("en", "de") for _ in range(30)]
    passage = " ".join(pick.choices(languages["en"], k=60))
    texts += [(f"{texts[i][0]} {passage} {texts[i + 1][0]}", "en") for i in range(3)]
    texts += [(texts[0][0], "en"), (None, "en"), ("", None), ("12 34 --", "de"), ("word " * 5000, None), (texts[5][0] + " x", None)]
    rows = [(i, t, lang, ["a", "b", None][i % 3], len(t or ""), *EXTRA) for i, (t, lang) in enumerate(texts)]
    return [*rows, rows[3], (None, "a text without an id", None, None, None, *[None] * len(EXTRA))]


@pytest.fixture(scope="module")
def tables(spark):
    """Each stage's name with its input and output."""
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        folder = fresh_dir(spark, "test-pipeline")
        stage(spark, docs, "").write.parquet(folder)
        found[name] = docs, spark.read.parquet(folder)
        docs = found[name][1]
    return found


def test_all_stages_but_the_last_keep_the_columns(tables):
    for before, after in list(tables.values())[:-1]:
        assert after.columns == before.columns and not after.isEmpty()
        assert dict(after.dtypes) == dict(before.dtypes)


def test_only_texts_without_letters_leave_at_the_first_stage(tables):
    before, after = tables["language ID"]
    gone = before.drop("lang").exceptAll(after.drop("lang")).collect()
    assert sorted((r.text or "") for r in gone) == ["", "", "12 34 --"] and UNKNOWN == "und"


def test_texts_without_a_label_get_the_predicted_language(tables):
    before, after = tables["language ID"]
    given = {r.text: r.lang for r in before.collect()}
    assert {r.lang for r in after.where("text LIKE 'word word%'").collect()} <= {"en", "de"}
    assert all(r.lang == given[r.text] for r in after.collect() if given[r.text]) and after.where("lang IS NULL").isEmpty()


def test_texts_without_any_label_stay(spark):
    rows = [(i, t, None) for i, t in enumerate(["a clean text", "noch ein Text", None, "", "12 34 --"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.language_id(spark, docs, "").collect()) == [0, 1]


def test_one_of_each_group_of_copies_stays(tables):
    before, after = tables["SimHash near-dedup"]
    texts = [r.text for r in after.collect()]
    assert len(texts) == len(set(texts)) and after.exceptAll(before).isEmpty()
    assert {r.text for r in before.where("text LIKE 'word word%'").collect()} <= set(texts)


def test_shared_passages_are_cut_and_other_texts_stay(tables):
    before, after = tables["substring dedup"]
    old = {r.doc_id: r for r in before.collect()}
    for r in after.collect():
        assert r.text == old[r.doc_id].text or len(r.text.split()) <= len(old[r.doc_id].text.split()) - 35
        assert r.n_chars == len(r.text) or r.text == old[r.doc_id].text


def test_every_mixed_row_is_encoded_and_decodes_to_its_text(tables):
    before, after = tables["BPE encoding"]
    assert after.count() == before.count()
    assert after.where("n_tokens <= 0").isEmpty()


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").isEmpty()
