"""Near-duplicate vectors by counting collisions on random lines.

Similar vectors lie close on any line that they are projected to. On each of many lines the
vectors are sorted and those in a window around a vector collide with it; pairs that collide
on enough lines are compared exactly. The windows and the number are set by the chance of
missing a pair at the least similarity. So that not everything is compared with everything,
vectors first meet in rooms: those on the same sides of a few lines, once for each of several
sets of lines, as many as that chance asks for.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.common import stored
from incidentflow.llm.components import components, within

LINES = 32
#: Chance that two vectors at the least similarity collide on a line.
COLLIDE = 0.95
#: Chance to miss a pair at the least similarity, by each of rooms and collisions.
MISS = 1e-4
#: Vectors that meet at a time; fuller rooms are compared in blocks of this size.
TOGETHER = 2048


def least_collisions(lines: int = LINES, collide: float = COLLIDE, miss: float = MISS) -> int:
    """The highest number of collisions that all but ``miss`` of the pairs reach."""
    chance, number = 0.0, 0
    while True:
        chance += math.comb(lines, number) * collide**number * (1 - collide) ** (lines - number)
        if chance > miss:
            return number
        number += 1


def rooms_for(vectors: int, similarity: float, miss: float = MISS) -> tuple[int, int]:
    """How many lines tell rooms apart, and how many sets of rooms there are."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / TOGETHER)))
    same = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, 1 if same == 1 else math.ceil(math.log(miss) / math.log(1 - same))


def similar_pairs(left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows of ``left`` and ``right`` whose cosine is at least ``similarity``."""
    left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    lines = np.random.default_rng(5).standard_normal((left.shape[1], LINES))
    # Twice the standard deviation of the distance on a line, for pairs that are just similar.
    reach = 1.96 * math.sqrt(2 - 2 * similarity)
    collisions = np.zeros((len(left), len(right)), np.uint8)
    for query, other in zip((left @ lines).T, (right @ lines).T, strict=True):
        order = np.argsort(other)
        rank = np.empty(len(other), np.int32)
        rank[order] = np.arange(len(other))
        low = np.searchsorted(other[order], query - reach, "left").astype(np.int32)
        high = np.searchsorted(other[order], query + reach, "right").astype(np.int32)
        collisions += (rank >= low[:, None]) & (rank < high[:, None])
    a, b = np.nonzero(collisions >= least_collisions())
    near = np.concatenate([np.einsum("ij,ij->i", left[a[k : k + 100_000]], right[b[k : k + 100_000]]) for k in range(0, len(a), 100_000)] or [np.zeros(0)])
    return a[near >= similarity], b[near >= similarity]


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """One row per vector: its key, ``n_links`` (other vectors of its label with a cosine of at
    least ``similarity``), ``component_id`` (smallest key that links lead to) and ``kept``.

    Vectors without a label, null, zero or with null or non-finite components link with
    nothing, and neither do vectors of different lengths. Equal vectors are compared once.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.exists(values, lambda x: x != 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.coalesce(usable, F.lit(False)) & F.col(label).isNotNull()
    name = F.when(usable, F.md5(F.concat_ws(" ", F.col(label).cast("string"), values.cast("array<string>")).cast("binary")))
    rows = vectors.select(F.col(key).alias("key"), F.xxhash64(name).alias("node"), usable.alias("usable"), F.concat_ws(" ", F.col(label).cast("string"), F.size(values).cast("string")).alias("label"), values.alias("vector"))
    distinct = stored(
        rows.where("usable").groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "vectors",
    )
    bits, sets = rooms_for(distinct.count(), similarity)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = np.random.default_rng(3).standard_normal((sets * bits, len(row["vector"])))
                sides = (lines @ np.array(row["vector"]) > 0).reshape(sets, bits)
                codes = (sides @ (1 << np.arange(bits))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["node"]] * sets), pa.array([row["n"]] * sets), pa.array([f"{row['label']} {k} {c}" for k, c in enumerate(codes)]),
                     pa.array([k for k in range(sets)], pa.int32()), pa.array([codes.tolist()] * sets, pa.list_(pa.int64())), pa.array([row["vector"]] * sets)],
                    ["node", "n", "room", "set", "codes", "vector"],
                )

    entered = distinct.mapInArrow(enter, "node long, n long, room string, set int, codes array<long>, vector array<double>")
    full = entered.groupBy("room").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("blocks"))
    blocked = entered.join(full, "room").withColumn("own", F.pmod("node", F.col("blocks")).cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = blocked.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    met = pairs.groupBy("room", "first", "second")
    found = stored(met.applyInArrow(compare(similarity), "node long, links long, root long"), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = distinct.join(links, "node", "left").join(roots, "node", "left")
    grouped = grouped.select("node", "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("key").alias("component_id"))
    results = grouped.join(least, "root").select("node", "n_links", "component_id")
    joined = rows.select("key", F.when(F.col("usable"), F.col("node")).alias("node")).join(results, "node", "left")
    component = F.coalesce("component_id", "key")
    return joined.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")
    )


def compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links between two blocks of a room, or inside one: per vector how many rows it links
    with, and the smallest vector that links lead to here."""

    def find(met: pa.Table) -> pa.Table:
        node, n, own, place = (met[c].to_numpy() for c in ("node", "n", "own", "set"))
        vectors = np.array(met["vector"].to_pylist())
        codes = np.array(met["codes"].to_pylist()).reshape(len(node), -1)
        blocks = met["first"][0].as_py(), met["second"][0].as_py()
        left, right = (np.flatnonzero(own == block) for block in blocks)
        a, b = similar_pairs(vectors[left], vectors[right], similarity) if len(left) and len(right) else (left[:0], left[:0])
        a, b = left[a], right[b]
        # Each pair counts in the first set of rooms in which it meets.
        first = (codes[a] == codes[b]).argmax(axis=1) == place[a] if len(a) else np.zeros(0, bool)
        use = first & ((a < b) | (blocks[0] != blocks[1]))
        a, b = a[use], b[use]
        links = np.bincount(a, n[b], len(node)) + np.bincount(b, n[a], len(node))
        order = np.argsort(node)
        rank = np.empty(len(node), np.int64)
        rank[order] = np.arange(len(node))
        root = node[order][within(len(node), rank[a], rank[b])[rank]]
        some = links > 0
        return pa.table([pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(root[some])], ["node", "links", "root"])

    return find
