"""Removal of word passages that occur more than once in a corpus.

A passage counts from ``min_words`` words on. Comparing every window of that
length across the corpus would shuffle about as much as the texts themselves,
so passages are found by seed and extension:

1. Seeds. Every window names one of the short word runs inside it as its
   anchor: the one with the smallest hash, the first of equals. Equal windows
   name equal anchors at the same place. Neighbouring windows mostly share an
   anchor, so a document has few, and each is compared across the corpus once.
2. Extension. An anchor that recurs is extended both ways to all windows that
   name it. If that whole context recurs too, so does each of its windows. Only
   where an anchor has different contexts, as at the ends of a common passage,
   are single windows compared: those of one copy of each context.
3. Overlapping windows that recur are joined into maximal passages and cut out.

Rows that already recur within a batch of texts need no comparison elsewhere, so
a batch sends one row for each anchor or window, and a passage shared by very
many documents does not gather in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tablecast.llm.common import WORD, map_texts, slices, texts
from tablecast.llm.word_windows import WordHashes, WordWindows, mix
from tablecast.sources.tables import read_table

MIN_WORDS = 35
ANCHOR_WORDS = 12
_WORD = re.compile(WORD.encode())

# What is known of a seed, as bits: its whole context recurs; its windows are to be compared.
_WHOLE, _COMPARE = 1, 2


def _anchored_runs(words: WordWindows, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first and last window, anchor and context hash."""
    windows = words.starts(min_words)
    if not len(windows):
        return windows, windows, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    starts = words.starts(anchor_words)
    lowest = np.full(len(words.text_of), np.iinfo(np.uint64).max, np.uint64)
    lowest[starts] = words.run_hash(starts, starts + anchor_words)
    hashes, place = lowest, np.arange(len(lowest))
    # Sliding minimum over the window's anchor candidates, by spans that double.
    span, candidates = 1, min_words - anchor_words + 1
    while span < candidates:
        step = min(span, candidates - span)
        right = lowest[step:] < lowest[:-step]
        place = np.where(right, place[step:], place[:-step])
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    place = place[windows]
    change = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = windows[change], windows[np.append(change[1:], len(windows)) - 1]
    anchor = place[change]
    context = words.run_hash(first, last + min_words) ^ mix((anchor - first).astype(np.uint64))
    return first, last, hashes[anchor], context


def _one_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each key occurs here, whether it is the first of its value, and a key to send it under.

    Only the first row of a value keeps its key; the others get keys of their
    own, so that they spread over all partitions.
    """
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    sent = mix(keys + np.arange(1, len(keys) + 1, dtype=np.uint64))
    sent[first] = keys[first]
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return count[group], leads, sent


def _rows(part: pa.RecordBatch, owner: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Output rows that belong to the documents at ``owner``."""
    at = pa.array(owner)
    arrays = [part.column("doc_id").take(at), part.column("text_hash").take(at)]
    for values in columns.values():
        arrays.append(pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_hash", *columns])


def _seeds(min_words: int, anchor_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            words = WordWindows([t.split() for t in texts(part)], hashes)
            first, _, anchor, context = _anchored_runs(words, min_words, anchor_words)
            anchors, _, key = _one_each(anchor)
            contexts, leads, _ = _one_each(context)
            owner = words.text_of[first]
            yield _rows(
                part,
                owner,
                key=key,
                context=context,
                start=first - words.first[owner],
                known=_WHOLE * (contexts > 1) + _COMPARE * (leads & (anchors > contexts)),
            )

    return run


def _windows(min_words: int, anchor_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages that surely recur, and the single windows that are left to compare."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            words = WordWindows([t.split() for t in texts(part)], hashes)
            first, last, _, _ = _anchored_runs(words, min_words, anchor_words)
            known = np.zeros(len(words.text_of) + 1, np.int64)
            seeds = part.column("seeds")
            flat = seeds.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(part.num_rows), np.diff(seeds.offsets.to_numpy()))
            np.bitwise_or.at(known, words.first[owner] + flat // 4, flat % 4)
            whole = known[first] & _WHOLE > 0
            single = known[first] & _COMPARE > 0
            sizes = (last - first + 1)[single]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = np.repeat(first[single], sizes) + offsets
            copies, _, key = _one_each(words.run_hash(window, window + min_words))
            start = np.concatenate([first[whole], window])
            length = np.concatenate([(last - first)[whole] + min_words, np.full(len(window), min_words)])
            owner = words.text_of[start]
            yield _rows(
                part,
                owner,
                key=np.concatenate([mix(start[: whole.sum()].astype(np.uint64)), key]),
                start=start - words.first[owner],
                length=length,
                known=np.concatenate([np.ones(whole.sum(), bool), copies > 1]),
            )

    return run


def _cut(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """``text`` without the passages (first word, word after the last), white space after them included."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, end in passages:
        kept.append(text[at : starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def _maximal(packed: np.ndarray) -> list[tuple[int, int]]:
    """Join overlapping or touching passages, given as start * 2**32 + length."""
    found: list[tuple[int, int]] = []
    for value in np.sort(packed).tolist():
        start, end = value >> 32, (value >> 32) + (value & 0xFFFFFFFF)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _removals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        left, passages = [], []
        for text, packed in zip(texts(part), part.column("passages")):
            found = _maximal(packed.values.to_numpy()) if packed.is_valid else []
            passages.append([{"first_word": a, "words": b - a} for a, b in found])
            left.append(_cut(text, found) if found else text)
        kept = pa.array(left, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [part.column("document"), kept, pa.array(passages, _PASSAGES_ARROW)],
            ["document", "kept_text", "removed"],
        )


_PASSAGES_ARROW = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64())]))
_PASSAGES = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "words")]))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Cut from every text all words inside a passage of ``min_words`` words that also starts elsewhere.

    Returns one row per row of ``docs`` (doc_id, text and any others): document
    (the row as it was), kept_text, and removed, the maximal passages as first
    word and number of words. All copies of a passage go, those within one text
    included; passages are judged on the input, not on what is left of it. NULL
    texts have no words and are left as an empty text. Repeated rows and repeated
    ids are separate documents; rows of equal id and text have equal passages, which are
    handled once.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    id_field = docs.schema["doc_id"]
    owner = [id_field, T.StructField("text_hash", T.LongType())]
    long = lambda name: T.StructField(name, T.LongType())
    rows = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text"),
        F.struct("*").alias("document"),
    )

    def attach(found: DataFrame, how: str) -> DataFrame:
        found = found.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
        same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
        return rows.join(found, same, how).drop("of_id", "of_hash")

    seeds = map_texts(
        rows.select("doc_id", "text_hash", "text"),
        _seeds(min_words, anchor_words),
        T.StructType([*owner, *map(long, ("key", "context", "start", "known"))]),
    )
    same_context = Window.partitionBy("key", "context")
    known = F.col("known")
    seeds = (
        seeds.withColumn("copy", F.row_number().over(same_context.orderBy("context")))
        .withColumn("contexts", F.count("*").over(same_context))
        .withColumn("anchors", F.count("*").over(Window.partitionBy("key")))
        .withColumn("known", known.bitwiseOR(F.when(F.col("contexts") > 1, _WHOLE).otherwise(0)))
        .withColumn(
            "known",
            known.bitwiseOR(F.when(F.expr("copy = 1 AND anchors > contexts"), _COMPARE).otherwise(0)),
        )
        .where("known > 0")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.col("start") * 4 + known).alias("seeds"))
    )
    windows = map_texts(
        attach(seeds, "inner"),
        _windows(min_words, anchor_words),
        T.StructType([*owner, *map(long, ("key", "start", "length")), T.StructField("known", T.BooleanType())]),
    )
    passages = (
        windows.withColumn("known", F.col("known") | (F.count("*").over(Window.partitionBy("key")) > 1))
        .where("known")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("length")).alias("passages"))
    )
    return map_texts(
        attach(passages, "left"),
        _removals,
        T.StructType(
            [
                T.StructField("document", rows.schema["document"].dataType),
                T.StructField("kept_text", T.StringType()),
                T.StructField("removed", _PASSAGES),
            ]
        ),
    )


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    words = F.regexp_count(F.col("kept_text"), F.lit(WORD)).cast("long")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, passage: total + passage["words"])
    return remove_repeats(docs).select(
        F.col("document.doc_id").alias("doc_id"),
        (words + removed).alias("n_words"),
        removed.alias("n_removed"),
        F.sha2(F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " ")), 256).alias("kept_sha256"),
    )
