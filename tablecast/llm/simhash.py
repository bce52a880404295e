"""Near-duplicate texts by SimHash, linked through anchor points.

A text's fingerprint has 64 bits: each is the majority of that bit over the
hashes of its word shingles. Texts with few differing bits are near duplicates.

To find them without comparing all pairs, each half of the fingerprint (32
bits) is covered by anchors: the code words of the Hamming code on 31 bits,
with the last bit kept as it is. Every half lies within one bit of an anchor,
its home. If two fingerprints differ in at most three bits, one of their halves
differs in at most one, so that one's home is within two bits of the other.
Each fingerprint is therefore sent to its home and to all anchors within two
bits (at most 17 for each half), and homes are compared with visitors anchor by
anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tablecast.llm.common import components, join_spread, map_texts, saved, slices, texts
from tablecast.sources.tables import read_table

SEED = 42
MAX_BITS = 3
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's shingles, each counted as often as it occurs; 0 without words.

    Letters A-Z are lower-cased first. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row of ``docs``; the fingerprint is a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts(part)), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("fingerprint", T.LongType())]
    )
    return map_texts(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), run, schema)


def _flips() -> list[list[int]]:
    """For each syndrome of the Hamming code: the bits to flip to reach each anchor within two bits.

    The first entry leads to the home. Position i (from 1) is bit i - 1; bit 31 is outside the code.
    """
    outside = 1 << 31
    flips = [[0, outside]]
    for syndrome in range(1, 32):
        home = 1 << (syndrome - 1)
        pairs = [(1 << (i - 1)) | (1 << ((i ^ syndrome) - 1)) for i in range(1, 32) if i < i ^ syndrome]
        flips.append([home, home | outside, *pairs])
    return flips


def _syndrome(half: Column) -> Column:
    """The position of the wrong bit of a 31-bit word, or 0 for a code word."""
    masks = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]
    parts = [(F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(masks)]
    return sum(parts[1:], parts[0])


def near_links(fingerprint_table: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    table = F.array(*[F.array(*[F.lit(f).cast("long") for f in flips]) for flips in _flips()])
    halves = (
        fingerprint_table.select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            F.posexplode(
                F.array(
                    F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)),
                    F.shiftrightunsigned("fingerprint", 32),
                )
            ).alias("side", "half"),
        )
        .withColumn("flips", F.element_at(table, _syndrome(F.col("half")) + 1))
    )
    # Both halves' anchors in one key: an anchor has 32 bits, so bit 32 can tell the sides apart.
    anchor = F.col("half").bitwiseXOR(F.col("flip")) + F.col("side").cast("long") * (1 << 32)
    homes = halves.withColumn("flip", F.element_at("flips", 1)).select(anchor.alias("anchor"), F.col("fingerprint").alias("a"))
    visitors = halves.withColumn("flip", F.explode("flips")).select(anchor.alias("anchor"), F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # The planner takes the visitors for as few as the fingerprints, and would broadcast them.
    met = homes.join(visitors.hint("merge"), "anchor").where(F.col("a") < F.col("b"))
    return met.where(differing <= max_bits).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, text_hash, fingerprint, component (one of the group's
    fingerprints) and component_id: the smallest doc_id that can be reached over
    links of at most ``max_bits`` differing bits, the row's own included. Equal
    fingerprints are one node, so a large group of copies costs no more than one
    text. NULL and blank texts have fingerprint 0 and are linked like any other.
    A NULL id counts only where the whole group has no other.
    """
    prints = saved(fingerprints(docs, shingle_words))
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    nodes = components(near_links(groups, max_bits)).withColumnRenamed("node", "fingerprint")
    # All of these tables grow with the documents, so none is broadcast by way of Spark's driver.
    linked = groups.join(nodes.hint("merge"), "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    linked = linked.join(lowest.hint("merge"), "component").select("fingerprint", "component", "lowest_id")
    labels = groups.join(linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("lowest_id", "first_id").alias("component_id"),
    )
    return join_spread(prints, labels.hint("merge"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs``, all columns, with one row of each group of near duplicates.

    The row with the smallest doc_id stays; among rows of that id, the one with
    the smallest text hash; of exact copies of a row, any one.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    keep = (
        found.groupBy("component")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("kept"))
        .select("kept.doc_id", "kept.text_hash")
        .withColumn("row_key", F.xxhash64("doc_id", "text_hash"))
    )
    rows = docs.select(F.struct("*").alias("document")).withColumn(
        "row_key", F.xxhash64("document.doc_id", F.xxhash64("document.text"))
    )
    copies = Window.partitionBy("row_key").orderBy("row_key")
    return (
        rows.join(keep.hint("merge"), "row_key", "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .select("document.*")
    )


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document (three-word shingles, three bits)."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
