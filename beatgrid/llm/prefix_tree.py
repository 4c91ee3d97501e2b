"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A conversation is a path of turn codes. Sorted, conversations with a common
opening are neighbours, and the number of turns that neighbours share says
where their branches meet. Within a partition, union-find joins neighbours by
that number, deepest first, so every step up finishes the nodes of one depth.

Only the nodes along a partition's first and last path can have more members
in other partitions. They stay open: the partition leaves these two paths
with the sums of all that hangs on them. A few such paths per partition are
joined in the same way until one run of them is left.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.tables import stored

#: Bytes of a turn's code: a digest of role and text, then the number of words.
DIGEST, CODE = 16, 20
WORD = r"[^\x20\x09-\x0D]+"
#: Ids of conversations with the same turns are first joined in blocks of so many numbers.
ID_BLOCK = 4096
#: One task joins so many partitions' open paths.
OPEN_PATHS = 8192
NO_ENDS = hashlib.sha256().hexdigest()

_HUNG = "depth long, n long, least long, children long, leaves long, saved long, ends string"
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
_ROWS = f"{_NODE}, path binary, hung array<struct<{_HUNG.replace(' ', ': ').replace(',:', ',')}>>"
_COLUMNS = [part.split()[0] for part in _NODE.split(", ")]


@dataclass
class Part:
    """Sums over some members of a node, and the finished rows of children that still need its smallest member."""

    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    rows: list[list] = field(default_factory=list)

    def add(self, n: int, least: int | None, children: int, leaves: int, saved: int, ends: str | None) -> None:
        self.n += n
        self.least = least if self.least is None else self.least if least is None else min(self.least, least)
        self.children += children
        self.leaves += leaves
        self.saved += saved
        self.ends = self.ends or ends

    def sums(self) -> tuple:
        return self.n, self.least, self.children, self.leaves, self.saved, self.ends


def _shared_turns(a: bytes, b: bytes) -> int:
    turns = 0
    while (turns + 1) * CODE <= len(a) and a[turns * CODE: (turns + 1) * CODE] == b[turns * CODE: (turns + 1) * CODE]:
        turns += 1
    return turns


def grow(paths: list[bytes], hung: list[list[tuple]], whole: bool, keyed: bool) -> Iterator[tuple[list[list], list]]:
    """Finished nodes of a sorted run of distinct paths, depth by depth, then what stays open.

    ``hung`` has for each path what hangs on its nodes (depth, then the sums
    of a ``Part``). Unless the run is ``whole``, nodes of the first and last
    path stay open; rows of their children carry the open parent's key. With
    ``keyed``, finished nodes show their own keys to such children.
    """
    joined, ends_at, events = defaultdict(list), defaultdict(list), defaultdict(list)
    for at, (path, following) in enumerate(zip(paths, paths[1:])):
        joined[_shared_turns(path, following)].append(at)
    for at, (path, parts) in enumerate(zip(paths, hung)):
        ends_at[len(path) // CODE].append(at)
        for depth, *sums in parts:
            events[depth].append((at, sums))
    leader = list(range(len(paths)))

    def find(at: int) -> int:
        while leader[at] != at:
            leader[at] = at = leader[leader[at]]
        return at

    spines = () if whole else tuple(dict.fromkeys((0, len(paths) - 1)))
    left: dict[int, list[tuple]] = {at: [] for at in spines}
    nodes: dict[int, Part | None] = {}  # by leader; None for an open node
    for depth in range(max(ends_at, default=-1), -1, -1):
        below, nodes = nodes, {}
        for at in joined[depth]:
            leader[find(at + 1)] = find(at)
        is_open = {find(at): at for at in reversed(spines) if len(paths[at]) >= depth * CODE}
        for at in ends_at[depth]:
            nodes.setdefault(find(at), Part())
        for at, child in below.items():
            node = nodes.setdefault(find(at), Part())
            if child is not None:
                node.add(child.n, child.least, 1, child.leaves, child.saved, None)
                node.rows += child.rows
        for at, sums in events[depth]:
            nodes[find(at)].add(*sums)

        finished = []
        for at, node in nodes.items():
            prefix = paths[at][:depth * CODE]
            if at in is_open:
                if node.n:
                    left[is_open[at]].append((depth, *node.sums()))
                key = hashlib.md5(prefix).digest()
                for row in node.rows:
                    row[9] = key
                finished += node.rows
                nodes[at] = None
                continue
            for row in node.rows:
                row[2] = node.least
            finished += node.rows
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * int.from_bytes(prefix[DIGEST - CODE:], "big")
            node.rows = [[node.least, depth, None, node.n, node.children, node.leaves, node.saved, node.ends or NO_ENDS,
                          hashlib.md5(prefix).digest() if keyed else None, None]]
        yield finished, []
    yield [row for node in nodes.values() if node for row in node.rows], [(paths[at], parts) for at, parts in left.items()]


def _batch(rows: list[list], left: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _HUNG.split(", ")]
    kinds = [pa.int64()] * 8 + [pa.binary()] * 2
    kinds[7] = pa.string()
    columns = [pa.array([row[k] for row in rows] + [None] * len(left), kind) for k, kind in enumerate(kinds)]
    parts = pa.struct([(name, pa.string() if name == "ends" else pa.int64()) for name in names])
    columns.append(pa.array([None] * len(rows) + [path for path, _ in left], pa.binary()))
    columns.append(pa.array([None] * len(rows) + [[dict(zip(names, part)) for part in hung] for _, hung in left], pa.list_(parts)))
    return pa.RecordBatch.from_arrays(columns, [*_COLUMNS, "path", "hung"])


def _grown(paths: list[bytes], hung: list[list[tuple]], whole: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    for rows, left in grow(paths, hung, whole, keyed) if paths else ():
        for first in range(0, max(len(rows), 1), 50_000):
            yield _batch(rows[first: first + 50_000], left if first == 0 else [])


def _first_run(whole: bool):
    """Nodes of one partition of ``path, block, n, least, ids``, sorted by path and block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, hung, ids = [], [], None
        for batch in batches:
            for path, n, least, block_ids in zip(*(batch.column(name).to_pylist() for name in ("path", "n", "least", "ids"))):
                if not paths or path != paths[-1]:
                    if paths:
                        hung[-1][0][-1] = ids.hexdigest()
                    paths.append(path)
                    hung.append([[len(path) // CODE, 0, least, 0, 0, 0, None]])
                    ids = hashlib.sha256(block_ids.encode())
                else:
                    ids.update(b"," + block_ids.encode())
                hung[-1][0][1] += n
        if paths:
            hung[-1][0][-1] = ids.hexdigest()
        yield from _grown(paths, hung, whole, keyed=False)
    return run


def _next_run(whole: bool):
    """Nodes of open paths that several partitions left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, hung = [], []
        for batch in batches:
            paths += batch.column("path").to_pylist()
            hung += [[tuple(part.values()) for part in parts] for parts in batch.column("hung").to_pylist()]
        yield from _grown(paths, hung, whole, keyed=True)
    return run


def _in_runs(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartitionByRange(parts, "path") if parts > 1 else rows.coalesce(1)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and the codes of its turns in order (``path`` binary)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 2 * (CODE - DIGEST), "0"))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("coded"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("coded")), lambda turn: turn["code"])
    return (coded.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(codes, "")).alias("path")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), one row each.

    A node of depth d stands for a sequence of d turns, compared by role and
    text, and has every conversation as member that starts with it; the node
    of depth 0 has all of them. Columns: ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, that of the node one turn shorter (null at
    depth 0); ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without
    children in its subtree, itself included; ``saved_tokens``, the words that
    need not be processed again in its subtree when every shared turn is
    processed once; ``ends_sha256``, a digest of the ids, ascending and joined
    by commas, of the members that end here.

    Turns go by ``turn``, nulls first, and those of equal number in a fixed
    order; null roles and texts count as empty. Rows without conv_id are left
    out, repeated rows are turns of their own, other columns are ignored.
    ``conversations`` may name further conversations, which have no turns.
    Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    alike = (conversation_paths(turns, conversations).groupBy("path", block.alias("block"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
             .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = [stored(_in_runs(alike, parts).sortWithinPartitions("path", "block").mapInArrow(_first_run(parts == 1), _ROWS),
                   "prefix_tree")]
    while parts > 1:
        parts = -(-parts // OPEN_PATHS)
        left = runs[-1].where("path is not null").select("path", "hung")
        runs.append(stored(_in_runs(left, parts).sortWithinPartitions("path").mapInArrow(_next_run(parts == 1), _ROWS),
                           "prefix_tree"))

    nodes = reduce(DataFrame.unionByName, runs).where("path is null")
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    waiting = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.where("parent_key is null").select(_COLUMNS[:8]).unionByName(waiting.select(_COLUMNS[:8]))
