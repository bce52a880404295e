"""Near-duplicate vectors by NN-descent.

A graph of near neighbours is refined step by step: vectors that share a
neighbour are likely neighbours themselves, so each vector's neighbours are
compared with one another and the best pairs are kept. The first graph compares
vectors that lie next to each other in the order of random projections.

A short list cannot hold all partners of a vector in a large group of near
duplicates. Such lists are full of links above the threshold, so they are
enlarged to the vector's whole group: the vectors it can reach over links. All
links of a vector lead into its group, and the group is compared in full, in
blocks, which gives exact link counts without writing out pairs.

Before that, the recall of the search is audited. Slightly changed copies of sampled
vectors, with a cosine just above the threshold, are searched along with the others;
the share of them that is linked to its original's group is the recall. While it is too
low, the search goes on with new projections. The audit adds a bounded number of vectors
and no links, so its cost does not depend on how many vectors have links. Vectors of
different lengths have no cosine, so each length is searched on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecast.llm.common import components, map_texts, saved
from tablecast.sources.tables import read_table

SIMILARITY = 0.9
NEIGHBOURS = 8
AUDIT_ROWS = 2000
RECALL = 0.99
MAX_ROUNDS = 100
PROJECTIONS = 5

_BLOCK = 512
_PROJECTION_BITS = 24
_PAIR = "a long, b long, cosine double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, stored as doubles in binary values."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _best_pairs(nodes: np.ndarray, vectors: np.ndarray, keep: int, similarity: float) -> pa.RecordBatch:
    """Each vector's best partners among these, and the first that it links to.

    The latter ties all members of a dense group to one of them.
    """
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    count = min(keep, len(nodes) - 1)
    best = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    first = np.argmax(cosine >= similarity, axis=1)
    row = np.concatenate([np.repeat(np.arange(len(nodes)), count), np.arange(len(nodes))])
    other = np.concatenate([best.ravel(), first])
    chosen = row != other
    row, other = row[chosen], other[chosen]
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[row]), pa.array(nodes[other]), pa.array(cosine[row, other])], ["a", "b", "cosine"]
    )


def _neighbours_by_projection(vectors: DataFrame, keep: int, similarity: float, seed: int) -> DataFrame:
    """Compare vectors that are close in the order of the signs of random projections."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            if planes is None:
                planes = np.random.default_rng(seed).standard_normal((rows.shape[1], _PROJECTION_BITS))
            codes = (rows @ planes > 0) @ (1 << np.arange(_PROJECTION_BITS, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("vector"), pa.array(codes)], ["node", "vector", "code"]
            )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                if part.num_rows > 1:
                    nodes = part.column("node").to_numpy()
                    yield _best_pairs(nodes, _matrix(part.column("vector")), keep, similarity)

    coded = vectors.mapInArrow(code, "node long, vector binary, code long")
    return coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(compare, _PAIR)


def _neighbours_of_neighbours(graph: DataFrame, vectors: DataFrame, keep: int, similarity: float) -> DataFrame:
    """Compare the neighbours of each vector, in either direction, with one another."""
    both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).distinct()
    lists = (
        _nearest(both, 2 * keep)
        .join(vectors.withColumnRenamed("node", "b"), "b")
        .groupBy("a")
        .agg(F.collect_list(F.struct("b", "vector")).alias("near"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for near in batch.column("near"):
                if len(near) > 1:
                    nodes = near.values.field("b").to_numpy()
                    found.append(_best_pairs(nodes, _matrix(near.values.field("vector")), keep // 2, similarity))
            if found:
                yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]

    return map_texts(lists.select("near"), compare, _PAIR)


def _nearest(graph: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return graph.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank")


def _changed_copies(vectors: DataFrame, similarity: float, rows: int) -> DataFrame:
    """(node, vector, original): copies of about ``rows`` vectors with a cosine just above ``similarity``."""
    parts = -(-vectors.count() // rows)
    sample = vectors.where(F.pmod(F.xxhash64(F.lit(0), "node"), F.lit(parts)) == 0)
    cosine = similarity + 0.1 * (1 - similarity)

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            changed = []
            for node, row in zip(batch.column("original").to_pylist(), _matrix(batch.column("vector"))):
                side = np.random.default_rng(node % 2**64).standard_normal(len(row))
                side -= (side @ row) * row
                length = np.linalg.norm(side)
                # In one dimension there is no other direction, and the copy stays as it is.
                changed.append((cosine * row + np.sqrt(1 - cosine**2) / length * side if length > 1e-9 else row).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(changed, pa.binary()), batch.column("original")], ["node", "vector", "original"]
            )

    named = sample.select(F.xxhash64(F.lit(1), "node").alias("node"), "vector", F.col("node").alias("original"))
    return saved(named.mapInArrow(change, "node long, vector binary, original long"))


def _search(vectors: DataFrame, similarity: float, neighbours: int, recall: float) -> DataFrame:
    """Links (a, b) that tie together the groups of ``vectors`` (node, vector), which have one length."""
    copies = _changed_copies(vectors, similarity, AUDIT_ROWS)
    probes = F.broadcast(copies.select(F.col("node").alias("a"), "original"))
    total = copies.count()
    everything = saved(vectors.unionByName(copies.drop("original")))
    links = vectors.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    probe_links, graph, reached = links, None, 0.0
    for attempt in range(MAX_ROUNDS):
        seeds = range(attempt * PROJECTIONS, (attempt + 1) * PROJECTIONS)
        found = reduce(DataFrame.unionByName, [_neighbours_by_projection(everything, neighbours, similarity, s) for s in seeds])
        found = saved(found if graph is None else found.unionByName(graph))
        graph = _nearest(found.distinct(), neighbours)
        refined = saved(_neighbours_of_neighbours(graph, everything, neighbours, similarity))
        graph = saved(_nearest(graph.unionByName(refined).distinct(), neighbours))
        near = found.unionByName(refined).where(F.col("cosine") >= similarity).select("a", "b")
        near = saved(near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
        # Links of the copies serve the audit alone.
        own = near.join(probes, "a", "left_anti").join(probes.withColumnRenamed("a", "b"), "b", "left_anti").select("a", "b")
        groups = saved(components(links.unionByName(own)))
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        probe_links = saved(probe_links.unionByName(near.join(probes, "a", "left_semi")).distinct())
        group_of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
        reaching = probe_links.join(probes, "a").join(group_of("b"), "b", "left").join(group_of("original"), "original", "left")
        same = F.coalesce("b_group", "b") == F.coalesce("original_group", "original")
        reached = reaching.where(same).select("a").distinct().count() / max(1, total)
        if reached >= recall or not total:
            return links
    raise RuntimeError(f"the search found {reached:.3f} of the links, below the recall of {recall}")


def _link_counts(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each vector between two blocks of its group, counted by the members of each class of copies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for left, right, rows in zip(
                batch.column("left").to_pylist(), batch.column("right").to_pylist(), batch.column("rows")
            ):
                node, block, size = (rows.values.field(n).to_numpy() for n in ("node", "block", "size"))
                vectors = _matrix(rows.values.field("vector"))
                a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
                linked = vectors[a] @ vectors[b].T >= similarity
                linked &= node[a][:, None] != node[b][None, :]
                nodes.append(node[a])
                links.append(linked @ size[b])
                if left != right:
                    nodes.append(node[b])
                    links.append(linked.T @ size[a])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes)), pa.array(np.concatenate(links))], ["node", "links"]
            )

    return run


def near_duplicate_vectors(
    rows: DataFrame, similarity: float = SIMILARITY, neighbours: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """Links and groups of near-duplicate vectors in ``rows`` (vec_id, embedding).

    Returns one row per row: vec_id, n_links (other rows with a cosine of at
    least ``similarity``) and component_id (the smallest vec_id that can be reached
    over links, the row's own included). The search goes on until it finds ``recall`` of the
    hardest links, and fails if it can't. Vectors that are NULL or zero, or have a
    NULL, infinite or NaN component, link with nothing. Only vectors of equal length
    link with one another. Copies of a vector are compared once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    rows = rows.select("vec_id", numbers.alias("embedding")).withColumn("usable", usable)
    members = saved(
        rows.select("vec_id", F.when(F.col("usable"), F.col("embedding")).alias("embedding"))
        .withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    )

    def unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for values in batch.column("embedding"):
                values = values.values.to_numpy()
                values = values / np.abs(values).max()
                vectors.append((values / np.linalg.norm(values)).tobytes())
            columns = [batch.column(name) for name in ("node", "first_id", "size", "length")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(vectors, pa.binary())], ["node", "first_id", "size", "length", "vector"]
            )

    classes = saved(
        members.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("size"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
        .select("node", "first_id", "size", "length", "embedding")
        .mapInArrow(unit, "node long, first_id long, size long, length int, vector binary")
    )
    links = classes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    # A length that only one vector has leaves nothing to compare.
    for row in classes.groupBy("length").count().where("count > 1").orderBy("length").collect():
        vectors = classes.where(F.col("length") == row.length).select("node", "vector")
        links = links.unionByName(_search(vectors, similarity, neighbours, recall))
    groups = saved(components(links))
    grouped = classes.join(groups, "node")
    sizes = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.ceil(F.count("*") / _BLOCK).alias("blocks")
    )
    grouped = saved(grouped.join(sizes, "component").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")))
    pairs = grouped.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).groupBy(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    blocks = pairs.agg(F.collect_list(F.struct("node", "block", "size", "vector")).alias("rows"))
    counts = (
        map_texts(blocks.select("left", "right", "rows"), _link_counts(similarity), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    found = classes.select("node", "size", "first_id").join(counts, "node", "left").join(
        grouped.select("node", "component_id"), "node", "left"
    )
    return members.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id",
        F.coalesce(F.col("size") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "first_id", "vec_id").alias("component_id"),
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links of all embeddings with a cosine of 0.9 or more; the first vector of each group is kept."""
    found = near_duplicate_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
