"""Byte-pair encoding of a corpus through a table of distinct words.

A byte-level tokenizer splits a text into words and encodes each by itself, so
equal words always get equal ids. Here each distinct word is encoded once:

1. Texts are split into words in Spark tasks.
2. Frequent words, counted on a sample, form a head table of bounded size, which
   every task holds. It covers most of any text. The sample decides only which
   words are looked up on the spot, never a result.
3. The remaining words are gathered by a hash of the word, so that each is encoded
   once, and their ids are joined back to their texts by position.

Decoding looks ids up in the tokenizer's id-to-piece table and joins the pieces.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse, repeat

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablecast.llm.common import map_texts, slices
from tablecast.sources.tables import read_table

HEAD_WORDS = 150_000
SAMPLE_ROWS = 20_000
_ENCODED_AT_ONCE = 5_000
_TABLE_WORDS = 100_000
_CHUNK = 1 << 20

# How byte-level tokenizers split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_USUAL = regex.compile(SPLIT)

_GAP = (0xFFFFFFFF).to_bytes(4, "little")


@functools.cache
def _settled() -> regex.Pattern:
    """The same split for texts that may hold letters or digits of the newest Unicode versions.

    The regex module knows some that tokenizers, like Python itself, still treat as symbols.
    """
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
    every = map(chr, range(sys.maxunicode + 1))
    unassigned = "".join(c if unicodedata.category(c) == "Cn" else " " for c in every)

    def newer(kind: str, example: str) -> str:
        """Ranges of characters that only the regex module counts as ``kind``."""
        settled = lambda c: " " if len(pieces(example + c[0])) == 1 else c[0]
        left = regex.sub(kind, settled, regex.sub(f"[^{kind}]", " ", unassigned))
        return "".join(f"{run[0]}-{run[-1]}" for run in re.findall("[^ ]+", left))

    letters, digits = newer(r"\p{L}", "a"), newer(r"\p{N}", "1")
    letter = rf"[\p{{L}}--[{letters}]]" if letters else r"\p{L}"
    digit = rf"[\p{{N}}--[{digits}]]" if digits else r"\p{N}"
    symbol = rf"[^\s[{letter}{digit}]]"
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{symbol}+|\s+(?!\S)|\s+", regex.V1)


def _split(text: str) -> list[str]:
    # In UTF-8, characters from U+0500 on begin with a byte from 0xD4; all before are long settled.
    usual = text.isascii() or np.frombuffer(text.encode(), np.uint8).max() < 0xD4
    return (_USUAL if usual else _settled()).findall(text)


def _letters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordSplitter:
    """Splits texts into words; special tokens stand alone."""

    def __init__(self, special: Iterable[str]):
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None

    def words(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return _split(text)
        parts = self._special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else _split(part))]


class WordTokenizer:
    """Encodes words and decodes ids as the tokenizer in ``spec`` (JSON) does."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        splitter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        if settings["normalizer"] or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        if splitter.get("add_prefix_space") or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("tokenizers that change white space around words are not supported")
        self.spec = spec
        self.special = [t["content"] for t in added]
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, four little-endian bytes an id."""
        parts = (words[i : i + _ENCODED_AT_ONCE] for i in range(0, len(words), _ENCODED_AT_ONCE))
        found = (self._tokenizer.encode_batch(part, add_special_tokens=False) for part in parts)
        return [np.array(x.ids, "<u4").tobytes() for part in found for x in part]

    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        letters = _letters_of_bytes()
        table = [b""] * (max(self._tokenizer.get_vocab().values(), default=-1) + 1)
        for piece, at in self._tokenizer.get_vocab().items():
            known = all(c in letters for c in piece)
            table[at] = bytes(letters[c] for c in piece) if known else piece.encode()
        return table


@functools.lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordTokenizer:
    """Made once in each Python process, as reading the vocabulary takes longer than many a task."""
    return WordTokenizer(spec)


def _read(tokenizer_file: str) -> WordTokenizer:
    with open(tokenizer_file, encoding="utf-8") as file:
        return _tokenizer(file.read())


def _head_words(docs: DataFrame, tokenizer: WordTokenizer, sample_rows: int, head_words: int) -> dict[str, bytes]:
    """Frequent words with their ids, from a sample of about ``sample_rows`` texts."""
    splitter = WordSplitter(tokenizer.special)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=16 << 20):
            found: Counter[str] = Counter()
            for text in part.column("text").to_pylist():
                found.update(splitter.words(text or ""))
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    rows = max(docs.count(), 1)
    sample = docs.select("text") if rows <= sample_rows else docs.select("text").sample(sample_rows / rows, seed=7)
    frequent = (
        map_texts(sample, run, "word string, n long")
        .where("length(word) <= 64")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(head_words)
        .select("word")
    )
    words = frequent.toArrow()["word"].to_pylist()
    return dict(zip(words, tokenizer.encode(words)))


def _pack(words: list[str]) -> bytes:
    """Any words as one compressed value: how many, their lengths in bytes, their bytes."""
    data = [w.encode() for w in words]
    lengths = np.fromiter(map(len, data), "<u4", len(data))
    return zstandard.compress(b"".join([len(data).to_bytes(4, "little"), lengths.tobytes(), *data]), 1)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:4], "little")
    ends = 4 + 4 * count + np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64)
    starts = [4 + 4 * count, *ends[:-1].tolist()]
    return [data[a:b] for a, b in zip(starts, ends.tolist())]


def _fill(tokens: np.ndarray, counts: np.ndarray, gaps: np.ndarray, rare: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All ids of a chunk with rare words' ids in their gaps, and the number of ids of each text."""
    sizes = np.ones(len(tokens), np.int64)
    sizes[gaps] = [len(ids) // 4 for ids in rare]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    filled = np.zeros(ends[-1], "<u4")
    common = np.ones(len(tokens), bool)
    common[gaps] = False
    from_head = np.zeros(len(filled), bool)
    from_head[ends[:-1][common]] = True
    filled[from_head] = tokens[common]
    filled[~from_head] = np.frombuffer(b"".join(rare), "<u4")
    return filled.tobytes(), np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    head_words: int = HEAD_WORDS,
    sample_rows: int = SAMPLE_ROWS,
    with_text: bool = False,
) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): its token ids, four little-endian bytes each.

    The ids are those of the tokenizer in ``tokenizer_file`` (a byte-level BPE in
    the JSON format of the tokenizers library) without added special tokens; their
    strings in a text count as special. NULL texts have no ids. Repeated ids are
    separate documents. ``with_text`` adds the text decoded from the ids, as
    ``decode_documents`` does, without another pass through Python.

    Texts travel in chunks of neighbouring rows, named by a hash of their content.
    ``docs`` is read twice and must give its rows in the same order each time, as
    files and checkpoints do; otherwise the job fails.
    """
    tokenizer = _read(tokenizer_file)
    spark = docs.sparkSession
    # The last value of the type marks a gap.
    narrow = np.dtype("<u2" if len(tokenizer.pieces()) < 0xFFFF else "<u4")
    gap = int(np.iinfo(narrow).max)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitter = WordSplitter(tokenizer.special)
    head = spark.sparkContext.broadcast(_head_words(docs, tokenizer, sample_rows, head_words))
    spec = spark.sparkContext.broadcast(tokenizer.spec)
    id_field = docs.schema["doc_id"]
    rows = docs.select("doc_id", "text")

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, list[list[str]]]]:
        """Each chunk with its name and its texts' words."""
        for part in slices(batches, limit=_CHUNK):
            found = part.column("text").to_pylist()
            name = xxhash.xxh3_128()
            for text in found:
                name.update(b"\0" if text is None else text.encode() + b"\1")
            yield part, name.digest(), [splitter.words(text or "") for text in found]

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chunk's ids as far as the head table has them."""
        look_up = head.value.get
        for part, name, texts in chunks(batches):
            ids = [b"".join(map(look_up, words, repeat(_GAP))) for words in texts]
            counts = [len(x) // 4 for x in ids]
            tokens = np.frombuffer(b"".join(ids), "<u4").astype(narrow).tobytes()
            doc_ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), doc_ids, pa.array([counts], pa.list_(pa.int64())), pa.array([zstandard.compress(tokens, 3)])],
                ["chunk", "doc_ids", "counts", "tokens"],
            )

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chunk's other words with their places, by a hash of the word."""
        frequent = head.value
        for _, name, texts in chunks(batches):
            words = [w for words in texts for w in filterfalse(frequent.__contains__, words)]
            bucket = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words)) % buckets
            order = np.argsort(bucket, kind="stable")
            for places in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(places):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "chunk": [name],
                            "bucket": [int(bucket[places[0]])],
                            "places": [zstandard.compress(np.diff(places, prepend=0).astype("<u4").tobytes(), 1)],
                            "words": [_pack([words[i] for i in places.tolist()])],
                        }
                    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct word once: a word has one bucket, and a bucket one task."""
        encoder, table = _tokenizer(spec.value), {}
        for batch in batches:
            found = []
            for packed in batch.column("words").to_pylist():
                words = _unpack(packed)
                if len(table) > _TABLE_WORDS:
                    table.clear()
                new = [w for w in dict.fromkeys(words) if w not in table]
                table.update(zip(new, encoder.encode([w.decode() for w in new])))
                ids = [table[w] for w in words]
                sizes = np.fromiter(map(len, ids), "<u4", len(ids)) // 4
                found.append(zstandard.compress(sizes.astype("<u4").tobytes() + b"".join(ids), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("places"), pa.array(found, pa.binary())], ["chunk", "places", "ids"]
            )

    def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the ids of rare words into the gaps that they left."""
        for batch in batches:
            for i in range(batch.num_rows):
                tokens = np.frombuffer(zstandard.decompress(batch.column("tokens")[i].as_py()), narrow)
                gaps = np.flatnonzero(tokens == gap)
                words: list[bytes] = [b""] * len(gaps)
                for answer in batch.column("rare")[i].as_py() or ():
                    places = np.cumsum(np.frombuffer(zstandard.decompress(answer["places"]), "<u4"), dtype=np.int64)
                    data = zstandard.decompress(answer["ids"])
                    ends = 4 * (len(places) + np.cumsum(np.frombuffer(data, "<u4", len(places)), dtype=np.int64))
                    start = 4 * len(places)
                    for place, end in zip(places.tolist(), ends.tolist()):
                        words[place] = data[start:end]
                        start = end
                if not all(words):
                    raise RuntimeError("the documents changed between two reads; write them to a table first")
                ids, counts = _fill(tokens, np.array(batch.column("counts")[i].as_py(), np.int64), gaps, words)
                ends = np.cumsum(4 * counts).tolist()
                texts = [ids[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(texts, pa.binary())], ["doc_id", "ids"]
                )

    found = (
        map_texts(rows, rare, "chunk binary, bucket long, places binary, words binary")
        .repartition("bucket")
        .mapInArrow(encode, "chunk binary, places binary, ids binary")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("places", "ids")).alias("rare"))
    )
    heads = T.StructType(
        [
            T.StructField("chunk", T.BinaryType()),
            T.StructField("doc_ids", T.ArrayType(id_field.dataType)),
            T.StructField("counts", T.ArrayType(T.LongType())),
            T.StructField("tokens", T.BinaryType()),
        ]
    )
    joined = map_texts(rows, known, heads).join(found, "chunk", "left")
    ids = T.StructField("ids", T.BinaryType())
    if not with_text:
        return joined.mapInArrow(filled, T.StructType([id_field, ids]))
    decode = _decoder(spark, tokenizer)
    return joined.mapInArrow(lambda batches: decode(filled(batches)), T.StructType([id_field, ids, _TEXT]))


_TEXT = T.StructField("text", T.StringType())


def _decoder(
    spark: SparkSession, tokenizer: WordTokenizer
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds text to batches of doc_id and ids, by the tokenizer's table of pieces."""
    shared = spark.sparkContext.broadcast(tokenizer.pieces())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for part in slices(batches, "ids"):
            found = [
                b"".join(map(piece, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                for ids in part.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pa.array(found, pa.string())], ["doc_id", "ids", "text"]
            )

    return run


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for.

    Bytes that are not UTF-8, which whole texts never give, become U+FFFD.
    """
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decoder(rows.sparkSession, _read(tokenizer_file)), T.StructType([*rows.schema, _TEXT]))


def tokens_and_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    The default tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs.select("doc_id", "text"), path, with_text=True).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, encoded and decoded again."""
    return tokens_and_digests(read_table(spark, base, "documents"))
