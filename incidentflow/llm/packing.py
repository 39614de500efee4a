"""Packing tokenized documents into as few fixed-length training sequences as possible.

How documents are combined depends on their lengths alone, so it is worked out once for the
histogram of lengths, whose size is bounded by the sequence length however many documents
there are. That is the cutting-stock problem. Each length has a price, and a knapsack finds for
every length the dearest combination that has it. Those without a gap are used as often as the
pieces that are left allow. Lengths of which they want more than there are get cheaper by a factor
(multiplicative weights), and the next knapsack looks for others. Where knapsacks find no more,
the few pieces that are left over go where they fit best.
The documents then look up their places by length and rank.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.llm.common import slices, stored
from incidentflow.llm.tokens import Encoder

#: Knapsacks in a row that may place no piece before the rest goes where it fits best.
PATIENCE = 20
#: Long pieces are worth more than their length, so that short ones stay to fill gaps.
LONG_WORTH = 8
#: What the price of a length is multiplied by when combinations want more of it than there is.
CHEAPER = 0.97


def dearest_first(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity`` the position in ``lengths`` of one that the dearest
    combination for it has, or -1 (lengths ascending; dynamic programming over the room)."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        k = fits[room]
        totals = best[room - lengths[:k]] + prices[:k]
        top = int(totals.argmax())
        best[room], taken[room] = totals[top], top
    return taken


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) such that each length is used as often as ``counts`` says and no
    combination is longer than ``capacity``."""
    left = {length: n for length, n in counts.items() if n > 0}
    chosen: list[tuple[int, tuple[int, ...]]] = []
    if capacity in left:
        chosen.append((left.pop(capacity), (capacity,)))
    lengths = np.array(sorted(left), dtype=np.int64)
    need = np.array([left[int(n)] for n in lengths], dtype=np.int64)
    prices = lengths * (1 + LONG_WORTH * lengths / capacity)
    gap = idle = 0
    while len(lengths) and idle < PATIENCE:
        taken = dearest_first(lengths, prices, capacity)
        scarce: set[int] = set()
        before = len(chosen)
        for longest in reversed(range(len(lengths))):
            if not need[longest]:
                continue
            used, room = Counter([longest]), capacity - int(lengths[longest])
            while taken[room] >= 0:
                used[int(taken[room])] += 1
                room -= int(lengths[taken[room]])
            lacking = [k for k, n in used.items() if need[k] < n]
            scarce.update(lacking)
            if not lacking and room <= gap:
                repeats = min(int(need[k]) // n for k, n in used.items())
                chosen.append((repeats, tuple(int(lengths[k]) for k, n in used.items() for _ in range(n))))
                for k, n in used.items():
                    need[k] -= repeats * n
        prices[list(scarce)] *= CHEAPER
        placed = len(chosen) > before
        idle, gap = (0, gap) if placed else (idle + 1, 2 * gap + 1)
        stay = need > 0
        lengths, need, prices = lengths[stay], need[stay], prices[stay]
    return chosen_with_rest(chosen, dict(zip(lengths.tolist(), need.tolist(), strict=True)), capacity)


def chosen_with_rest(
    chosen: list[tuple[int, tuple[int, ...]]], left: dict[int, int], capacity: int
) -> list[tuple[int, tuple[int, ...]]]:
    """``chosen`` with the lengths that are ``left`` put in, longest first, each where the
    least room stays, or into new combinations."""
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for repeats, used in chosen:
        open_by_room[capacity - sum(used)].append((repeats, used))
    groups = np.array([len(open_by_room[room]) if room in open_by_room else 0 for room in range(capacity + 1)])

    def put(repeats: int, used: tuple[int, ...]) -> None:
        room = capacity - sum(used)
        open_by_room[room].append((repeats, used))
        groups[room] += 1

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            fitting = np.flatnonzero(groups[length:])
            if not len(fitting):
                each = min(n, capacity // length)
                put(n // each, (length,) * each)
                n %= each
                continue
            room = length + int(fitting[0])
            repeats, used = open_by_room[room].pop()
            groups[room] -= 1
            each = min(room // length, max(1, n // repeats))
            now = min(repeats, n // each)
            put(now, (*used, *(length,) * each))
            if repeats > now:
                put(repeats - now, used)
            n -= now * each
    return [group for groups_of_room in open_by_room.values() for group in groups_of_room]


def places(chosen: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank: the piece with
    rank r of a length lies in sequence ``first sequence + r - first rank`` at ``offset``."""
    rows, ranks, sequence = [], Counter(), 0
    for repeats, used in chosen:
        offset = 0
        for length in used:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end: int, key: str, text: str) -> DataFrame:
    """A row per piece: where it starts in its document, its length and checksum, and its
    number among the pieces of that length that one task made (``task``, ``nth``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder.of_worker(tokenizer), TaskContext.get().partitionId()
        last = np.array([end], dtype="<u4").tobytes()
        seen: Counter[int] = Counter()
        for batch in slices(batches, "text"):
            rows = []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(value or "") + last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    length = stop - start
                    rows.append((i, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                ["key", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long")


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: its key, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is its token ids and the id ``end``. Only documents over ``capacity`` are cut,
    into full pieces after a first that may be shorter. A null or empty text is one piece
    that holds ``end`` alone; repeated rows are packed each; no rows give no rows.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity, end, key, text), "token_pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(combinations(histogram, capacity))
    starts = table[:, 0] << 40 | table[:, 1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = table[np.searchsorted(starts, batch.column("length").to_numpy() << 40 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "task"]).select(
        "key", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")
    )
    kind = pieces.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(assign, schema).withColumnRenamed("key", key)
