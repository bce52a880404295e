"""Quality rules for texts, run as a short-circuit cascade.

A text is rejected by the first rule that it breaks, and no later rule looks at
it. On a sample, each rule is timed and its rejections are counted; the rules
then run in order of rejections per second. The order changes the cost only:
a text is kept if, and only if, no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tablecast.llm.common import map_texts, slices, texts
from tablecast.llm.word_windows import WordHashes, WordWindows, mix
from tablecast.sources.tables import read_table

SAMPLE_ROWS = 1000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_DRAWS = 1 << 40
_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SMALL = bytes(range(ord("a"), ord("z") + 1))
_WITH_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
# Thai, Lao, Tibetan, Burmese, Khmer, kana, and Chinese characters are written without spaces between words.
_UNSPACED = re.compile("[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\U00020000-\U0003FFFF]")


def _without(text: bytes, characters: bytes) -> int:
    """How many bytes ``text`` has besides ``characters``."""
    return len(text.translate(None, characters))


def _many_symbols(text: bytes) -> bool:
    """More than one symbol (#*$%&|<>) for every ten words."""
    return 10 * (len(text) - _without(text, _SYMBOLS)) > len(text.split())


def _odd_word_length(text: bytes) -> bool:
    """Words of fewer than 2 or more than 15 characters on average; scripts without spaces have no such words."""
    characters, words = text.translate(None, _SPACE).decode(), len(text.split())
    if 2 * words <= len(characters) <= 15 * words:
        return False
    return 2 * len(_UNSPACED.findall(characters)) <= len(characters)


def _shouting(text: bytes) -> bool:
    """More capitals than small letters, of any script."""
    if text.isascii():
        return _without(text, _SMALL) > _without(text, _CAPITALS)
    letters = text.decode()
    return sum(map(str.isupper, letters)) > sum(map(str.islower, letters))


def _repeated_lines(text: bytes) -> bool:
    """More than half of the lines equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def _few_letters(text: bytes) -> bool:
    """Fewer than half of the words have a letter."""
    words = text.split()
    return 2 * sum(map(bool, map(_WITH_LETTER.search, words))) < len(words)


def _stutter(text: bytes) -> bool:
    """More than a third of the words equal the one before."""
    words = text.split()
    return 3 * sum(map(eq, words, words[1:])) > len(words)


RULES: dict[str, Callable[[bytes], bool]] = {
    "many_symbols": _many_symbols,
    "odd_word_length": _odd_word_length,
    "shouting": _shouting,
    "repeated_lines": _repeated_lines,
    "few_letters": _few_letters,
    "stutter": _stutter,
}


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those with the most rejections per second on a sample of texts first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sample = texts(part)
            for name, breaks in RULES.items():
                began = time.perf_counter()
                rejected = sum(map(breaks, sample))
                spent = time.perf_counter() - began
                yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected], "seconds": [spent]})

    # Drawn by a hash, so that each task hands in its part of the sample alone.
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(_DRAWS)) < share * _DRAWS).select("text")
    measured = (
        map_texts(sample, run, "rule string, rejected long, seconds double")
        .groupBy("rule")
        .agg((F.sum("rejected") / F.sum("seconds")).alias("rate"), F.sum("seconds").alias("seconds"))
        .collect()
    )
    best = {row["rule"]: (-row["rate"], row["seconds"]) for row in measured}
    return sorted(RULES, key=lambda name: best.get(name, (0.0, 0.0)))


def text_statistics(parts: list[bytes], hashes: WordHashes) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    words = WordWindows([t.split() for t in parts], hashes)
    start = words.starts(REPEAT_WINDOW)
    # The same window in another text is another value.
    window = words.run_hash(start, start + REPEAT_WINDOW) ^ mix(words.text_of[start].astype(np.uint64) + np.uint64(1))
    _, group, count = np.unique(window, return_inverse=True, return_counts=True)
    repeated = start[count[group] > 1]
    change = np.zeros(len(words.text_of) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[: len(words.text_of)] > 0)])
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in parts]
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.array([len(t.translate(None, _SPACE).decode()) for t in parts], np.int64),
        "n_symbols": np.array([len(t) - _without(t, _SYMBOLS) for t in parts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.diff(covered[words.first]),
    }


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than ten words, or more than a fifth of them in
    five-word windows that the text repeats. ``kept``: neither that nor any rule
    rejects the text. NULL texts have no words, and so fail.
    """
    order = order or rule_order(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rules = [RULES[name] for name in order]
        for part in slices(batches):
            data = texts(part)
            found = text_statistics(data, hashes)
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
            )
            kept = [not bad and not any(breaks(text) for breaks in rules) for text, bad in zip(data, failed)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, found.values()), pa.array(failed), pa.array(kept, pa.bool_())],
                ["doc_id", *found, "base_failed", "kept"],
            )

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [T.StructField(n, T.LongType()) for n in counts]
    fields += [T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")]
    return map_texts(docs.select("doc_id", "text"), run, T.StructType([docs.schema["doc_id"], *fields]))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(read_table(spark, base, "documents"))
