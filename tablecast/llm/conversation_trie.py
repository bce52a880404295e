"""The prefix tree of conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns. Rather than bring every turn of every
conversation together with its equals, conversations are compared in blocks:

1. A turn's digest stands for all turns up to it. Each conversation is cut into
   blocks of eight turns, and conversations are grouped by the digests at the blocks'
   ends, so that a shared opening is one row from there on.
2. Where a block is the only one that follows its opening, all its turns have the same
   conversations. Only where siblings diverge are the turns inside the blocks compared.
3. Every node belongs to its conversation with the smallest id. A conversation's own
   nodes form the end of its path, so all of them lie below any node that it shares
   with a smaller one. Sums over whole subtrees therefore need no walk through the
   tree: they are sums over a node's conversations.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tablecast.llm.common import join_spread, running, saved
from tablecast.operators.rows import with_row_id

BLOCK_TURNS = 8

_ROOT = "named_struct('a', 0L, 'b', 0L)"


class Trie(NamedTuple):
    """``nodes``, one row for each node, and ``ends`` (conv_id, node), where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation in blocks, with the digest of all turns up to each turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.substring(role, 1, 100).alias("role"),
        F.substring(text, 1, 100).alias("head"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    order = ["conv_id", "turn", "role", "head", "a", "b"]
    rows = saved(with_row_id(rows, "row", order_by=order).select("conv_id", "row", "a", "b", "chars"))
    rows = running(rows, "conv_id", "row", F.sum, depth=F.lit(1))
    # The digest of a sequence joins those of its turns, each mixed with its place.
    place = F.col("depth")
    rows = saved(rows.select("conv_id", "depth", "chars", F.xxhash64(place, "a").alias("a"), F.xxhash64(place, "b").alias("b")))
    rows = running(rows, "conv_id", "depth", F.bit_xor, all_a=F.col("a"), all_b=F.col("b"))
    node = F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b"))
    parent = F.struct(F.col("all_a").bitwiseXOR(F.col("a")).alias("a"), F.col("all_b").bitwiseXOR(F.col("b")).alias("b"))
    turn = F.struct("depth", node.alias("node"), parent.alias("parent"), "chars")
    block = F.floor((place - 1) / BLOCK_TURNS).alias("block")
    return rows.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(turn)).alias("turns")).drop("block")


def _per_turn(blocks: DataFrame, **totals: Callable[[str], Column]) -> DataFrame:
    """``totals`` of each turn's node; turns are brought together only where siblings diverge."""
    fields = ["depth", "parent", "chars"]
    rows = blocks.select("diverges", *totals, F.inline("turns"))
    shared = rows.where("diverges").groupBy("node").agg(
        *[F.first(name).alias(name) for name in fields], *[total(name).alias(name) for name, total in totals.items()]
    )
    return rows.where("NOT diverges").select("node", *fields, *totals).unionByName(shared)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, NULL first; those of equal turn by role, then by text (its
    first 100 characters, then a hash). A NULL role or text counts as empty, repeated turns
    stay, and turns without a conv_id belong to no conversation. ``conversations`` (conv_id)
    adds conversations that have no turns. The tree of no conversations has no nodes.

    Nodes have: node (their key), conv_id (the smallest id of a conversation that starts with
    the node's turns), depth (number of turns, 0 at the root), parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in the subtree, the node included), and saved_chars:
    characters that the subtree's texts would take more if every conversation had its own copy.
    """
    blocks = saved(_blocks(turns).withColumn("end", F.element_at("turns", -1)["node"]))
    alike = saved(
        blocks.groupBy("end")
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
        .withColumn("opening", F.element_at("turns", 1)["parent"])
    )
    siblings = alike.groupBy("opening").agg((F.count("*") > 1).alias("diverges"))
    alike = saved(join_spread(alike, siblings, "opening").drop("opening"))

    last = blocks.groupBy("conv_id").agg(F.max_by("end", F.element_at("turns", -1)["depth"]).alias("node"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        last = known.join(last, "conv_id", "full")
    ends = saved(last.select("conv_id", F.coalesce("node", F.expr(_ROOT)).alias("node")))

    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.selectExpr(f"{_ROOT} AS node", "0L AS depth", f"IF(false, {_ROOT}, NULL) AS parent", "0L AS chars", "*")
    nodes = saved(_per_turn(alike, n_convs=F.sum, conv_id=F.min).unionByName(root))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(
        nodes.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
        .drop("chars")
    )

    # What lies below a node: all that its conversations own, but for what its own one has above it.
    own = saved(nodes.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"), F.count_if(F.col("n_children") == 0).alias("own_leaves")))
    owned = join_spread(blocks.select("conv_id", "end"), own, "conv_id").groupBy("end").agg(
        F.sum("own_saved").alias("own_saved"), F.sum("own_leaves").alias("own_leaves")
    )
    below = _per_turn(alike.join(owned, "end"), own_saved=F.sum, own_leaves=F.sum).select("node", "own_saved", "own_leaves")
    all_owned = own.agg(F.sum("own_saved").alias("own_saved"), F.sum("own_leaves").alias("own_leaves"))
    below = below.unionByName(all_owned.withColumn("node", F.expr(_ROOT)))
    nodes = running(nodes, "conv_id", "depth", F.sum, path_saved=F.col("saved"), path_nodes=F.lit(1))
    nodes = saved(
        nodes.join(below, "node").select(
            "node", "parent", "conv_id", "depth", "n_convs", "n_children",
            F.coalesce("own_leaves", F.lit(0)).alias("n_leaves"),
            (F.coalesce("own_saved", F.lit(0)) - F.col("path_saved") + F.col("saved")).alias("saved_chars"),
            (F.col("path_nodes") == 1).alias("first_own"),
        )
    )
    # A conversation also owns the parents of its own nodes, except for the first.
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("NOT first_own").withColumn("parent_conv_id", F.col("conv_id"))
    nodes = join_spread(nodes.where("first_own AND depth > 0"), owners, "parent").unionByName(inner).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    )
    return Trie(nodes.drop("parent", "first_own"), ends)
