"""The tree of shared beginnings of conversations, as a cache of computed prefixes would hold it.

Conversations are sorted by their turns, so those that begin alike lie next to each other. In
each partition, neighbours are joined in descending order of how many turns they share; where
two groups join, the tree branches. Only the two outermost conversations of a partition may
share nodes with other partitions. What hangs from their paths is summed up on them, and these
paths are then merged in one pass over all partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.common import stored

#: Hexadecimal digits that stand for a turn: 128 bits of a SHA-256 hash.
CODE = 32

#: A node of one partition's tree. ``side`` is null where no other partition can have the node; else
#: it is 0 on the path of the partition's first conversation and 1 on the rest of its last one's.
#: Such nodes leave out what their children on these paths add. The parent is named by its
#: conversation, or by its side where that conversation is not known yet.
NODES = {
    "part": pa.int64(),
    "side": pa.int64(),
    "depth": pa.int64(),
    "code": pa.string(),
    "size": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "parent_side": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "ends": pa.list_(pa.int64()),
}
NODES_SCHEMA = ", ".join(f"{name} {'string' if kind == pa.string() else 'array<long>' if name == 'ends' else 'long'}" for name, kind in NODES.items())


def paths(turns: DataFrame, conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, path, sizes): a code per turn, joined, and the bytes of each turn's text."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    code = F.substring(F.sha2(F.concat(F.length(by).cast("string"), F.lit(":"), by, said).cast("binary"), 256), 1, CODE)
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), code.alias("code"), F.octet_length(said).alias("size")).alias("said"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    every = conversations.select(F.col(key).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return every.join(found, "conv_id", "left").select(
        "conv_id", F.coalesce(F.array_join("said.code", ""), F.lit("")).alias("path"), F.coalesce("said.size", F.array().cast("array<int>")).alias("sizes")
    )


def shared_turns(codes: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it; the first none."""
    shared = np.zeros(len(depths), np.int64)
    most = np.minimum(depths, np.roll(depths, 1))
    alike, depth = np.arange(1, len(depths)), 0
    while len(alike):
        alike = alike[most[alike] > depth]
        alike = alike[codes[starts[alike] + depth] == codes[starts[alike - 1] + depth]]
        depth += 1
        shared[alike] = depth
    return shared


class Branches:
    """Nodes of a partition's tree at which conversations end or part: lists with an entry for each."""

    def __init__(self, ids: np.ndarray, depths: np.ndarray, shared: np.ndarray, starts: np.ndarray, total: np.ndarray):
        n = len(ids)
        self.depth, self.least, self.first = depths.tolist(), ids.tolist(), list(range(n))
        self.count, self.children, self.leaves, self.below, self.parent = [1] * n, [0] * n, [0] * n, [0] * n, [-1] * n
        self.starts, self.total = starts.tolist(), total.tolist()
        self.absorbed = set()
        group, top = list(range(n)), list(range(n))

        def find(k: int) -> int:
            while group[k] != k:
                group[k] = k = group[group[k]]
            return k

        for k in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
            left, right, depth = find(k - 1), find(k), int(shared[k])
            node, other = self.at(depth, top[left]), top[right]
            if self.depth[other] > depth:
                self.attach(other, node)
            else:  # the same turns to the end
                self.absorbed.add(other)
                self.count[node] += 1
                self.least[node] = min(self.least[node], self.least[other])
            group[right], top[left] = left, node
        self.root = self.at(0, top[find(0)])

    def at(self, depth: int, node: int) -> int:
        """``node``, or a new one above it if it lies deeper than ``depth``."""
        if self.depth[node] == depth:
            return node
        for column, value in ((self.depth, depth), (self.least, self.least[node]), (self.first, self.first[node]), (self.parent, -1)):
            column.append(value)
        for column in (self.count, self.children, self.leaves, self.below):
            column.append(0)
        self.attach(node, len(self.depth) - 1)
        return len(self.depth) - 1

    def attach(self, node: int, parent: int) -> None:
        self.parent[node] = parent
        self.count[parent] += self.count[node]
        self.least[parent] = min(self.least[parent], self.least[node])
        self.add(node, parent, 1)

    def add(self, node: int, parent: int, sign: int) -> None:
        """Adds to ``parent`` what hangs from it at ``node``, or takes it away."""
        start = self.starts[self.first[node]]
        size = self.total[start + self.depth[node]] - self.total[start + self.depth[parent]]
        self.children[parent] += sign
        self.leaves[parent] += sign * (self.leaves[node] or 1)
        self.below[parent] += sign * (self.below[node] + (self.count[node] - 1) * size)


def partition_tree(part: int, ids: np.ndarray, codes: np.ndarray, sizes: np.ndarray, depths: np.ndarray) -> pa.RecordBatch:
    """All nodes of the tree over a partition's sorted conversations."""
    starts = np.cumsum(depths) - depths
    total = np.append(0, np.cumsum(sizes))
    shared = shared_turns(codes, starts, depths)
    tree = Branches(ids, depths, shared, starts, total)
    own = np.array([k for k in range(len(tree.depth)) if k not in tree.absorbed])
    first, count, parent = (np.array(x)[own] for x in (tree.first, tree.count, tree.parent))
    side_of = np.full(len(tree.depth), -1)
    side_of[own] = np.where(first == 0, 0, np.where(first + count == len(ids), 1, -1))
    # What is on the outer paths is added up once these are merged. From the root down, so that
    # each node still has all of its own when it is taken away from its parent.
    outer = own[(side_of[own] >= 0) & (parent >= 0)]
    for node in sorted(outer.tolist(), key=lambda k: tree.depth[k]):
        tree.add(node, tree.parent[node], -1)
    deepest, least, children, leaves, below = (np.array(x)[own] for x in (tree.depth, tree.least, tree.children, tree.leaves, tree.below))
    above = np.where(parent >= 0, np.array(tree.depth)[parent], -1)

    # A node for each depth between a branch and the one above it.
    rows = np.repeat(np.arange(len(own)), deepest - above)
    depth = np.arange(len(rows)) - np.repeat(np.cumsum(deepest - above) - deepest - 1, deepest - above)
    last, top = depth == deepest[rows], depth == above[rows] + 1
    side = side_of[own][rows]
    inner = side < 0
    turn = np.maximum(starts[first[rows]] + depth - 1, 0)
    size = np.where(depth > 0, np.append(sizes, 0)[turn], 0)
    rest = total[starts[first[rows]] + deepest[rows]] - total[starts[first[rows]] + np.maximum(depth - 1, 0)]
    parent_side = np.where(top, side_of[parent[rows]], side)
    parent_side[depth == 0] = -1
    known = (parent_side < 0) & (depth > 0)
    same = np.append(False, (shared[1:] == depths[1:]) & (depths[1:] == depths[:-1]))
    run_ends = np.append(np.flatnonzero(~same)[1:], len(ids))
    ending = run_ends[np.cumsum(~same) - 1][first[rows]] - first[rows]
    ending[~last | (depths[first[rows]] != depth)] = 0
    members = np.repeat(first[rows] - np.cumsum(ending) + ending, ending) + np.arange(ending.sum())
    columns = {
        "part": np.full(len(rows), part),
        "side": pa.array(side, mask=inner),
        "depth": depth,
        "code": pa.array(np.append(codes, b"")[np.where(depth > 0, turn, -1)].astype(str), mask=inner),
        "size": pa.array(size, mask=inner),
        "conv_id": least[rows],
        "parent_conv_id": pa.array(np.where(top, np.array(tree.least)[parent[rows]], least[rows]), mask=~known),
        "parent_side": pa.array(parent_side, mask=parent_side < 0),
        "n_convs": count[rows],
        "n_children": np.where(last, children[rows], inner),
        "n_leaves": np.where(inner, np.maximum(leaves[rows], 1), np.where(last, leaves[rows], 0)),
        "saved": np.where(inner, below[rows] + (count[rows] - 1) * rest, np.where(last, below[rows], 0)),
        "ends": pa.ListArray.from_arrays(np.append(0, np.cumsum(ending)).astype(np.int32), pa.array(ids[members])),
    }
    return pa.RecordBatch.from_arrays([pa.array(columns[name]).cast(kind) for name, kind in NODES.items()], list(NODES))


def partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows:
        sizes = rows["sizes"].combine_chunks()
        codes = b"".join(path.as_buffer() for path in rows["path"])
        yield partition_tree(
            TaskContext.get().partitionId(),
            rows["conv_id"].to_numpy(),
            np.frombuffer(codes, f"S{CODE}"),
            sizes.flatten().to_numpy().astype(np.int64),
            np.diff(sizes.offsets.to_numpy()).astype(np.int64),
        )


MERGED = "part long, side long, depth long, conv_id long, is_node boolean, parent_side long, n_convs long, n_children long, n_leaves long, saved long"


def merged_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outer paths of all partitions, in order, with equal nodes made one. Each node comes back
    under every place it had; ``is_node`` marks one of them."""
    open_nodes: list[dict] = []
    done: list[tuple] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            saved = node["saved"] + (node["n_convs"] - 1) * node["size"]
            leaves = node["n_leaves"] or 1
            for k, (part, side, parent_side) in enumerate(node["places"]):
                done.append((part, side, node["depth"], node["conv_id"], k == 0, parent_side, node["n_convs"], node["n_children"], leaves, saved))
            if open_nodes:
                above = open_nodes[-1]
                above["n_children"] += 1
                above["n_leaves"] += leaves
                above["saved"] += saved

    def closed() -> pa.RecordBatch:
        names = [column.split()[0] for column in MERGED.split(", ")]
        columns = list(zip(*done, strict=True)) or [[]] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if name == "is_node" else pa.int64()) for c, name in zip(columns, names, strict=True)], names)

    for batch in batches:
        for row in batch.to_pylist():
            depth, place = row["depth"], (row["part"], row["side"], row["parent_side"])
            if len(open_nodes) > depth and open_nodes[depth]["code"] == row["code"]:
                node = open_nodes[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["places"].append(place)
            else:
                close(depth)
                open_nodes.append(row | {"places": [place]})
        yield closed()
    close(0)
    yield closed()


def prefix_tree(
    turns: DataFrame, conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and the conversations that end in each.

    A node stands for all ``conversations`` that begin with the same turns; the root for all,
    those without turns included. It is named by its smallest conversation (``conv_id``) and its
    ``depth``, and has the ``parent_conv_id``, ``n_convs``, ``n_children``, the childless nodes
    at or below it (``n_leaves``), and how many bytes of text it and the nodes below it save if
    each is kept once (``saved``).

    The second table lists ``ends`` (ascending ids) by node, in several rows with ascending
    ``part`` where partitions share the node.

    Turns are ordered by number, null first; turns with the same number have a fixed order. Null
    roles and texts are empty ones. Null conversation ids are left out. A conversation's
    hashes, 32 bytes for each turn, must fit in a task.
    """
    every = paths(turns, conversations, key, turn, role, text)
    ordered = every.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ordered.mapInArrow(partition_trees, NODES_SCHEMA), "prefix_trees")
    outer = found.where("side is not null").drop("ends").coalesce(1).sortWithinPartitions("part", "side", "depth")
    merged = stored(outer.mapInArrow(merged_paths, MERGED), "merged_prefixes")

    values = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    inner = found.where("side is null").select("part", "parent_side", *values)
    nodes = inner.unionByName(merged.where("is_node").withColumn("parent_conv_id", F.lit(None).cast("long")).select(inner.columns))
    parents = merged.select("part", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("merged_parent"))
    nodes = nodes.join(parents, ["part", "parent_side", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_parent"))

    ends = found.where(F.size("ends") > 0).select("part", "side", "depth", "conv_id", "ends")
    names = merged.select("part", "side", "depth", F.col("conv_id").alias("merged_id"))
    ends = ends.join(names, ["part", "side", "depth"], "left").withColumn("conv_id", F.coalesce("merged_id", "conv_id"))
    return nodes.select(values), ends.select("conv_id", "depth", "part", "ends")


def ends_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 hash of each node's ``ends``, joined by commas. They
    are read in order, so that any number of them fits in a task."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if node == (conv_id, depth):
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv_id, depth), hashlib.sha256()
                running.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "depth", "ends_sha256"])

    texts = ends.select("conv_id", "depth", "part", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids"))
    ordered = texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")
