"""The prefix tree of conversations against brute force, on turns made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablecast.llm import common
from tablecast.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, row int, a string"


def _rows() -> list[tuple]:
    """Made-up turns: shared openings of many lengths, copies, ties, NULLs and one very long conversation."""
    pick = random.Random(4)
    rows = []
    for conv in range(120):
        opening = [("system", f"opening {conv % 3}")] * (conv % 12) + [("user", f"question {pick.randint(0, 2)}")] * pick.randint(0, 9)
        own = [(pick.choice(["user", None, "assistant"]), pick.choice(["", None, "é" * 3, f"own {conv}"])) for _ in range(pick.randint(0, 4))]
        rows += [(conv, turn, *said) for turn, said in enumerate(opening + own)]
    rows += [(500, turn, "user", f"question {turn % 2}") for turn in range(400)] + [(501, turn, "user", f"question {turn % 2}") for turn in range(300)]
    rows += [(7, None, "user", "without a place"), (7, None, None, "without a place"), (7, 0, "user", "b"), (7, 0, "user", "a"), rows[40], rows[40]]
    return rows


def _expected(rows: list[tuple], more: list[int]) -> tuple[set, dict]:
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(said[conv])) for conv in [*said, *more]}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        spared[node] = sum(spared[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    first = {node: min(convs) for node, convs in members.items()}
    nodes = {
        (first[n], len(n), first[n[:-1]] if n else None, len(members[n]), len(children[n]), leaves[n], spared[n]) for n in members
    }
    return nodes, {conv: (first[path], len(path)) for conv, path in paths.items()}


@pytest.mark.parametrize("stretch", [4096, 16])
def test_nodes_match_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(common, "_STRETCH", stretch)
    rows = _rows()
    table = spark.createDataFrame([(*row, "n", 1, 2, "a") for row in rows] + [(None, 1, "user", "no id", *[None] * 4)], SCHEMA)
    trie = prefix_trie(table, spark.createDataFrame([(3,), (900,), (900,), (None,)], "conv_id long"))
    nodes, ends = _expected(rows, [900])
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    found = trie.nodes.collect()
    assert {tuple(r[c] for c in columns) for r in found} == nodes and len(found) == len(nodes)
    places = {r.node: (r.conv_id, r.depth) for r in found}
    assert {r.conv_id: places[r.node] for r in trie.ends.collect()} == ends


def test_no_conversations_and_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).nodes.isEmpty() and prefix_trie(nothing).ends.isEmpty()
    root = prefix_trie(nothing, spark.createDataFrame([(5,), (4,)], "conv_id long")).nodes.collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in root] == [(4, 0, 2, 0, 1, 0)]
