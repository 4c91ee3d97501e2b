"""The tree of conversation openings against a plain version. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from beatgrid.llm import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(turns: list[tuple], others: set[int] = frozenset()) -> set[tuple]:
    """Nodes found by listing the members of every opening."""
    paths = {c: [] for c in others}
    for conv, _, role, text, *_ in sorted(turns, key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(child) for child in children[node]]
        return (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * words)

    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below(node),
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("open_paths", [8192, 3])
def test_nodes_equal_those_of_a_plain_version(spark, monkeypatch, open_paths):
    monkeypatch.setattr(prefix_tree, "OPEN_PATHS", open_paths)
    chosen = random.Random(3)
    turns = []
    for conv in range(400):
        for turn in range(chosen.choice([1, 2, 3, 3, 4, 7])):
            word = "hello there" if turn == 0 and conv % 3 else chosen.choice(["yes", "no  no", "why\tnot now"])
            turns.append((conv * 1000, turn, "user" if turn % 2 else None, word, "x"))
    turns += [(7, t, "user", f"step {t}", "x") for t in range(120)]
    rows = spark.createDataFrame(turns, TURNS)
    others = spark.createDataFrame([(5,), (7,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(rows, others).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(turns, {5, 7})


def test_odd_rows(spark):
    turns = [(1, None, None, None, None), (1, 0, "user", "", None), (2, None, "", "", None), (2, 0, "user", None, None),
             (3, 0, "a:", "b", None), (4, 0, "a", ":b", None), (5, 1, "user", "x " * 50_000, None), (6, 1, "a", "b", None),
             (6, 1, "a", "b", None)]
    rows = spark.createDataFrame([*turns, (None, 1, "user", "lost", None)], TURNS)
    assert {tuple(r) for r in prefix_tree.prefix_tree(rows).collect()} == plain_tree(turns)
    assert prefix_tree.prefix_tree(rows.limit(0)).collect() == []
