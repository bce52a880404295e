"""The corpus pipeline: from raw documents to token counts of a clean, mixed corpus.

Each stage takes (spark, docs, base) and returns a table, which ``run`` writes as
Parquet and reads again as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecast.llm.language_id import UNKNOWN, fit_languages, has_letter, held_out, identify_languages
from tablecast.llm.mixing import mix
from tablecast.llm.simhash import drop_near_duplicates
from tablecast.llm.substring_dedup import remove_repeats
from tablecast.llm.word_bpe import tokens_and_digests
from tablecast.runtime import fresh_dir
from tablecast.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are in no language: those without text or without a letter.

    All others stay, also where no labelled text is there to learn their language from. A
    document without a language gets the predicted one.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model).where(has_letter(F.col("document.text")))
    predicted = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    lang = F.coalesce(F.col("document.lang"), predicted).alias("lang")
    return found.select(*[lang if name == "lang" else F.col("document")[name].alias(name) for name in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    found = remove_repeats(docs).where((F.size("removed") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    cut = F.size("removed") > 0
    changed = {
        "text": F.when(cut, F.col("kept_text")).otherwise(F.col("document.text")),
        "n_chars": F.when(cut, F.char_length("kept_text").cast("long")).otherwise(F.col("document.n_chars")),
    }
    return found.select(*[changed.get(n, F.col("document")[n]).alias(n) for n in docs.columns])


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    mixed = mix(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every document, and decode it again as a check."""
    return tokens_and_digests(docs)


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("source mix", source_mix),
    ("BPE encoding", token_counts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
