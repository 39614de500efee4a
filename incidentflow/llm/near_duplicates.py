"""Near-duplicate documents by HyperMinHash, confirmed on their full shingle sets.

A document's shingles are hashed once and dealt to buckets; each keeps its least hash as a
register of 16 bits: the number of leading zeros and the bits after them. Documents with a
band of equal registers are candidates. Their registers, corrected for chance collisions,
estimate the similarity, and what may reach the threshold is decided on the full sets.

Documents with equal sets are compared once. Among candidates of a band, the document with
the most candidates over all bands is compared with the others first: in a group of near
copies it is the one that most others resemble. Where that links them, they need no comparison
with each other, so large groups take as many as they have members. The documents of other
bands meet with their full sets in the group of all that bands connect, and only links leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.llm.common import stored
from incidentflow.llm.components import components
from incidentflow.llm.passages import FILE_BLOCKS, Units, mixed, opened, range_hashes, text_blocks

BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
#: Bits kept after the leading zeros, and the chance that different least hashes agree in all.
MANTISSA = 10
COLLISION = 1 / 3 / (1 << MANTISSA)
#: Estimates may be this far below the threshold: five standard deviations at 0.8.
SLACK = 0.15
#: Documents that one is compared with at a time.
TOGETHER = 256
#: A document's number has 23 bits for the input partition, 20 for the block in it and 20 for
#: the place in the block.
BLOCK_DOCUMENTS = PARTITION_BLOCKS = 1 << 20
#: Documents, and shingles of theirs, that meet another such block in one task.
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 1 << 20
#: The value of an empty register; no least hash has it.
EMPTY = (1 << 16) - 1
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# For each register the order in which it borrows from the others if its bucket is empty.
BORROW = np.random.default_rng(13).random((REGISTERS, REGISTERS)).argsort(axis=1).argsort(axis=1)
np.fill_diagonal(BORROW, -1)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin. A
    text of fewer words than ``size`` has all of them as its one shingle; without words none."""
    words, _, _, first = Units(words=True).split(LOWER[data], starts)
    bounds = np.append(first, len(words))
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(1, n - size + 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    at = bounds[text] + np.arange(len(text)) - np.append(0, np.cumsum(count))[text]
    hashes = np.zeros(0, np.uint64)
    step = 1 << 16
    parts = []
    for k in range(0, len(at), step):
        lo, hi = at[k], min(len(words), at[min(k + step, len(at)) - 1] + size)
        own = at[k : k + step]
        parts.append(range_hashes(words[lo:hi], own - lo, np.minimum(own + size, bounds[text[k : k + step] + 1]) - lo))
    hashes = np.concatenate(parts or [hashes])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def least_hashes(hashes: np.ndarray, bounds: np.ndarray, buckets: int) -> np.ndarray:
    """Text x register, EMPTY where a bucket has no hash."""
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    values = mixed(hashes * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1))
    none = np.uint64((1 << 64) - 1)
    least = np.full(len(n) * buckets, none)
    np.minimum.at(least, text * buckets + (hashes % np.uint64(buckets)).astype(np.int64), values)
    least = least.reshape(-1, buckets)
    zeros = 63 - np.floor(np.log2(np.maximum(1, least >> np.uint64(11)).astype(float))).astype(np.int64) - 11
    rest = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return np.where(least == none, np.uint16(EMPTY), (zeros.astype(np.uint16) << MANTISSA) | rest.astype(np.uint16))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Text x register. An empty bucket has the register of the first other one in its order
    that is not empty, so small sets are compared as surely as large ones."""
    out = least_hashes(hashes, bounds, REGISTERS)
    for k in np.flatnonzero((out == EMPTY).any(axis=1) & (np.diff(bounds) > 0)):
        full = np.flatnonzero(out[k] != EMPTY)
        out[k] = out[k][full[BORROW[:, full].argmin(axis=1)]]
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the sets behind each row of registers."""
    return ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)


def short_number(block: Column) -> Column:
    """The number of a text block with fewer bits for its place in the input partition, so that
    documents can be numbered inside it."""
    place = block.bitwiseAND(F.lit((1 << 32) - 1))
    return F.when(place < PARTITION_BLOCKS, F.shiftright(block, 32) * PARTITION_BLOCKS + place).otherwise(
        F.raise_error(F.lit("an input partition has too many blocks of text; read the table in more partitions"))
    )


def sketch(shingle: int) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, bounds = shingle_sets(*opened(row["lengths"], row["size"], row["texts"]), shingle)
                filled = np.append(hashes, np.uint64(0))
                n = np.diff(bounds)
                prints = [np.where(n > 0, np.add.reduceat(x, bounds[:-1]), 0).astype(np.uint64).view(np.int64) for x in (mixed(filled), mixed(filled + np.uint64(1)))]
                node = row["block"] * BLOCK_DOCUMENTS + np.arange(len(n))
                found = [x.tobytes() for x in registers(hashes, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(row["keys"], pa.int64()), pa.array(n.astype(np.int64)), *map(pa.array, prints), pa.array(found, pa.binary())],
                    ["node", "key", "n", "print1", "print2", "registers"],
                )

    return make


def band_hashes(values: np.ndarray) -> np.ndarray:
    """Text x band, from text x register."""
    codes = mixed(values.astype(np.uint64).ravel() + np.uint64(1))
    at = np.arange(0, len(codes), ROWS)
    return mixed(range_hashes(codes, at, at + ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        yield pa.RecordBatch.from_arrays([pa.array(band_hashes(values).ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))], ["band", "node"])


def may_link(threshold: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("of_a", "of_b"))
            near = pa.array(estimate(a, b) >= threshold - SLACK)
            yield batch.select(["a", "b"]).filter(near)

    return keep


def with_sets(blocks: DataFrame, asked: DataFrame, shingle: int) -> DataFrame:
    """``asked`` with the full ``set`` of each row's ``node``, made from its text. A task holds
    one block of text at a time."""
    names = asked.columns

    def send(block: pa.Table, rows: pa.Table) -> pa.Table:
        sets = []
        if block.num_rows and rows.num_rows:
            row = block.to_pylist()[0]
            hashes, bounds = shingle_sets(*opened(row["lengths"], row["size"], row["texts"]), shingle)
            sets = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in rows["node"].to_numpy() % BLOCK_DOCUMENTS]
        return rows.select(names).slice(0, len(sets)).append_column("set", pa.array(sets, pa.binary()))

    texts = blocks.select("block", "lengths", "size", "texts").groupBy("block")
    rows = asked.withColumn("block", F.floor(F.col("node") / BLOCK_DOCUMENTS)).groupBy("block")
    return texts.cogroup(rows).applyInArrow(send, T.StructType([*asked.schema, T.StructField("set", T.BinaryType())]))


def similar(own: np.ndarray, others: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets ``others`` are similar enough to ``own``; none is empty."""
    sizes, every = np.array([len(x) for x in others]), np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= round(threshold * 100) * (len(own) + sizes - both)


def confirm(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        sets = {node: np.frombuffer(x, np.uint64) for node, x in zip(group["node"].to_pylist(), group["set"].to_pylist(), strict=True)}
        a = group["a"][0].as_py()
        own = sets.pop(a)
        linked = np.array(list(sets))[similar(own, list(sets.values()), threshold)]
        return pa.table([pa.array([a] * len(linked), pa.int64()), pa.array(linked, pa.int64())], ["a", "b"])

    return compare


def confirmed(blocks: DataFrame, likely: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """The pairs (a, b) of ``likely`` whose full sets are similar enough. Each ``a`` is compared
    in parts of about TOGETHER others."""
    likely = stored(likely, "likely_pairs")
    sizes = likely.groupBy("a").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    part = F.pmod(F.xxhash64("b"), F.col("parts")).alias("part")
    parts = likely.join(sizes, "a").select("a", part, F.col("b").alias("node"))
    asked = parts.unionByName(parts.select("a", "part", F.col("a").alias("node")).distinct())
    compared = with_sets(blocks, asked, shingle).groupBy("a", "part").applyInArrow(confirm(threshold), "a long, b long")
    return stored(compared, "document_links")


def meeting_groups(members: DataFrame) -> DataFrame:
    """Who meets whom: rows of ``members`` (band, node, root, n) by ``group``. All documents that
    bands connect are one group, so each is sent once; where they are too many for a block,
    each band is a group (``banded``)."""
    first = members.groupBy("band").agg(F.min("node").alias("b"))
    chains = components(members.join(first, "band").select(F.col("node").alias("a"), "b")).withColumnRenamed("root", "chain")
    nodes = members.select("node", "root", "n").distinct().join(chains, "node")
    few = (F.count("*") <= BLOCK_MEMBERS) & (F.sum("n") <= BLOCK_SHINGLES)
    nodes = stored(nodes.join(nodes.groupBy("chain").agg(few.alias("few")), "chain"), "connected_documents")
    whole = nodes.where("few").select(F.col("chain").alias("group"), F.lit(False).alias("banded"), "node", "root", "n")
    many = members.join(nodes.where("not few").select("node"), "node", "left_semi")
    return whole.unionByName(many.select(F.col("band").alias("group"), F.lit(True).alias("banded"), "node", "root", "n"))


def links_among(blocks: DataFrame, members: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """The links between documents of a group that have different roots. Large groups meet in
    pairs of blocks."""
    count = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    rows = members.join(members.groupBy("group", "banded").agg(count.alias("blocks")), ["group", "banded"])
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("group", "banded", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "node", "root")

    def meet(group: pa.Table) -> pa.Table:
        own, node, root = (group[c].to_numpy() for c in ("own", "node", "root"))
        number, banded, first, second = (group[c][0].as_py() for c in ("group", "banded", "first", "second"))
        sets = [np.frombuffer(x, np.uint64) for x in group["set"].to_pylist()]
        values = registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        bands_of = band_hashes(values)
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        found = [np.zeros((2, 0), np.int64)]
        for i in left:
            others = right[(root[right] != root[i]) & ((right > i) | (first != second))]
            others = others[estimate(values[others], values[i]) >= threshold - SLACK]
            if banded:
                # Two documents meet in the first band that they share.
                shared = bands_of[others] == bands_of[i]
                others = others[bands_of[i][shared.argmax(axis=1)] == number]
            if len(others):
                linked = node[others[similar(sets[i], [sets[k] for k in others], threshold)]]
                found.append(np.stack([np.full(len(linked), node[i]), linked]))
        a, b = np.concatenate(found, axis=1)
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    groups = with_sets(blocks, rows, shingle).groupBy("group", "banded", "first", "second")
    return stored(groups.applyInArrow(meet, "a long, b long"), "document_links")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles`` (distinct ones of ``shingle`` words),
    ``component_id`` (smallest key that links lead to) and ``kept``, true for that document.

    Documents link whose sets have a Jaccard similarity of ``threshold`` (in whole percent) or
    more. Null and empty texts have no shingles and link with nothing.
    """
    blocks = stored(text_blocks(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "text"), "text_blocks", FILE_BLOCKS)
    blocks = blocks.select(short_number(F.col("block")).alias("block"), "lengths", "size", "texts", F.col("rows.key").alias("keys"))
    sketches = stored(blocks.mapInArrow(sketch(shingle), "node long, key long, n long, print1 long, print2 long, registers binary"), "sketches")
    equal = ["n", "print1", "print2"]
    classes = sketches.where("n > 0").groupBy(*equal).agg(F.min("node").alias("class"), F.min("key").alias("least"))
    distinct = sketches.join(classes.select(F.col("class").alias("node")), "node", "left_semi").select("node", "n", "registers")
    banded = distinct.mapInArrow(bands, "band long, node long")
    several = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(banded.join(several, "band"), "shared_bands")
    candidates = shared.groupBy("node").agg(F.sum("members").alias("candidates"))
    central = shared.join(candidates, "node").groupBy("band").agg(F.max(F.struct("candidates", "node"))["node"].alias("a"))
    pairs = shared.join(central, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    pairs = pairs.join(distinct.select(F.col("node").alias("a"), F.col("registers").alias("of_a")), "a")
    pairs = pairs.join(distinct.select(F.col("node").alias("b"), F.col("registers").alias("of_b")), "b")
    roots = components(confirmed(blocks, pairs.mapInArrow(may_link(threshold), "a long, b long"), threshold, shingle))
    members = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members = members.join(apart, "band").join(distinct.select("node", "n"), "node").select("band", "node", "root", "n")
    found = links_among(blocks, meeting_groups(stored(members, "band_members")), threshold, shingle)
    roots = components(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    grouped = classes.join(roots, F.col("class") == F.col("node"), "left").select(*equal, "least", F.coalesce("root", "class").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    results = grouped.join(smallest, "root").select(*equal, "component_id")
    component = F.coalesce("component_id", "key")
    return sketches.select("key", *equal).join(results, equal, "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")
    )
