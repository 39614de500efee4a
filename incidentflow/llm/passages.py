"""Passages that repeat across documents, searched over all of them with bounded memory.

Texts are kept as compressed blocks of a few megabytes, and every exchange between tasks is
about blocks, so neither long texts nor passages that many documents share make large tasks:

1. Each window of a text names one of the short sequences in it, the one whose hash is least.
   Equal windows name equal sequences, so only windows whose sequence appears in two documents
   can repeat. Blocks send the hashes of theirs and learn which are shared.
2. The text around shared sequences goes to the bucket of its hash, once per block however
   often it stands there. There ``classify`` tells which windows are equal.
3. Blocks get back which windows also start in a document that comes earlier, and drop what
   those windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from incidentflow.llm.common import byte_lengths, compressed, slices, stored

#: From the values of many sequences laid end to end and the starts of windows in them to a
#: number per window that is equal for equal windows alone.
Classify = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
LETTER_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
CHUNK = 1 << 17
#: Blocks of text that a task holds at a time when it stores or reads them.
FILE_BLOCKS = 8
#: Bytes from which on a word gets a cryptographic hash.
LONG_WORD = 200
#: Groups of hashes or passages that a shuffle partition holds; a task takes one at a time.
GROUPS = 4
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LAST = np.iinfo(np.int64).max
NOWHERE = np.zeros(0, np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of FACTOR, and of its inverse, modulo 2^64."""
    up = np.full(n, FACTOR, np.uint64)
    down = np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``codes``, equal for equal ranges wherever they lie."""
    up, down = powers(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:-1])])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class Units:
    """What texts are compared by: bytes or words. Both are given by values, equal for equal
    units, and words also by where each begins and ends in the text."""

    words: bool

    def split(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Values, begins and ends of the units, and how many units precede each text. Bytes are
        their own values and places, so that they take no more memory than the text."""
        if not self.words:
            return data, NOWHERE, NOWHERE, text_starts
        inside = ~SPACES[data]
        before = np.concatenate([[False], inside[:-1]])
        before[text_starts[text_starts < len(data)]] = False
        begins = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]])
        inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
        after[inner - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        values = np.concatenate([range_hashes(LETTER_CODES[data[lo:hi]], begins[a:b] - lo, ends[a:b] - lo) for a, b, lo, hi in chunks_of(begins, ends)] or [np.zeros(0, np.uint64)])
        # Range hashes tell words apart, but for long ones made to collide.
        for k in np.flatnonzero(ends - begins > LONG_WORD):
            values[k] = int.from_bytes(hashlib.blake2b(data[begins[k] : ends[k]].tobytes(), digest_size=8).digest())
        return values, begins, ends, np.searchsorted(begins, text_starts)


def chunks_of(begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of units that cover about CHUNK bytes each, with the bytes they cover."""
    a = 0
    while a < len(begins):
        b = max(a + 1, int(np.searchsorted(begins, begins[a] + CHUNK)))
        yield a, b, int(begins[a]), int(ends[b - 1])
        a = b


def named_runs(values: np.ndarray, text_starts: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of a text that name the same short sequence: the hash of
    that, where the run starts, and how many windows it has."""
    found = []
    bounds = np.append(text_starts, len(values))
    a = 0
    while a < len(text_starts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + CHUNK, "right")) - 1)
        lo, hi = int(bounds[a]), int(bounds[b])
        n = hi - lo - window + 1
        if n > 0:
            at = np.arange(hi - lo - short + 1)
            codes = LETTER_CODES[values[lo:hi]] if values.dtype == np.uint8 else values[lo:hi]
            least = range_hashes(codes, at, at + short)
            width, wanted = 1, window - short + 1
            while width < wanted:
                step = min(width, wanted - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            lengths = np.diff(bounds[a : b + 1])
            fits = at[:n] + window <= np.repeat(bounds[a + 1 : b + 1] - lo, lengths)[:n]
            new = fits.copy()
            new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
            stops = np.append(np.flatnonzero(new | ~fits), n)
            starts = np.flatnonzero(new)
            found.append((least[starts], starts + lo, stops[np.searchsorted(stops, starts) + 1] - starts))
        a = b
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def binary(values: np.ndarray, kind: type) -> bytes:
    return np.asarray(values).astype(kind).tobytes()


def table(rows: list[tuple], names: str, kinds: tuple[pa.DataType, ...]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names.split())


def text_blocks(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` as rows of many: block, the texts' ``lengths`` and ``size`` in bytes, the
    compressed ``texts``, and the other columns as an array of ``rows``."""
    rest = T.StructType([f for f in documents.schema if f.name != text])
    kind = to_arrow_type(rest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, text):
            lengths = byte_lengths(batch.column(text))
            data = "".join(t or "" for t in batch.column(text).to_pylist()).encode()
            others = pa.StructArray.from_arrays([batch.column(f.name) for f in kind], fields=list(kind))
            rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), others)
            packed = compressed(data)
            columns = [[number], [lengths.tobytes()], [len(data)], [packed]]
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), rows], ["block", "lengths", "size", "texts", "rows"]
            )
            number += 1

    schema = T.StructType.fromDDL("block long, lengths binary, size long, texts binary").add("rows", T.ArrayType(rest))
    return documents.select(*[f.name for f in rest], F.col(text).cast("string")).mapInArrow(pack, schema)


def opened(lengths: bytes, size: int, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's bytes and where its texts start."""
    data = np.frombuffer(pa.decompress(texts, size, "zstd", asbytes=True) if size else b"", np.uint8)
    return data, np.cumsum(np.append(0, np.frombuffer(lengths, np.int64)))[:-1]


@dataclass(frozen=True)
class Search:
    """Drops from each text what windows of ``window`` units cover that also start in a
    document with a smaller key."""

    units: Units
    window: int
    short: int
    classify: Classify
    key: str = "doc_id"
    text: str = "text"

    def send_hashes(self, buckets: int) -> Callable:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    data, starts = opened(row["lengths"], row["size"], row["texts"])
                    values, _, _, text_starts = self.units.split(data, starts)
                    hashes, at, _ = named_runs(values, text_starts, self.window, self.short)
                    text = np.searchsorted(text_starts, at, "right")
                    order = np.argsort(hashes, kind="stable")
                    hashes, text = hashes[order], text[order]
                    first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
                    group = np.cumsum(first) - 1
                    several = np.bincount(group, np.append(False, text[1:] != text[:-1])[: len(text)] & ~first) > 0
                    hashes = hashes[first]
                    # Without the last bit, which says whether several texts of the block have it.
                    codes = (hashes >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | several.astype(np.uint32)
                    rows = by_bucket(hashes, buckets, lambda of, block=row["block"], codes=codes: (block, codes[of].tobytes()))
                    yield from table(rows, "bucket block hashes", (pa.int32(), pa.int64(), pa.binary())).to_batches()

        return send

    def send_passages(self, buckets: int) -> Callable:
        names = "bucket block runs sizes size texts"
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary())

        def send(block: pa.Table, shared: pa.Table) -> pa.Table:
            if not block.num_rows or not shared.num_rows:
                return table([], names, kinds)
            row = block.to_pylist()[0]
            data, text_starts = opened(row["lengths"], row["size"], row["texts"])
            values, begins, ends, unit_starts = self.units.split(data, text_starts)
            hashes, at, count = named_runs(values, unit_starts, self.window, self.short)
            known = [
                np.frombuffer(codes, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(bucket)
                for bucket, codes in zip(shared["bucket"].to_pylist(), shared["hashes"].to_pylist(), strict=True)
            ]
            codes = hashes >> np.uint64(33) << np.uint64(33) | hashes % np.uint64(buckets)
            use = np.isin(codes, np.concatenate(known))
            hashes, at, count = hashes[use], at[use], count[use]
            text = np.searchsorted(unit_starts, at, "right") - 1
            keys = np.array(row["keys"], np.int64)[text]
            first, last = at, at + count + self.window - 1
            if self.units.words:
                first, last = begins[first], ends[last - 1]
            raw = data.tobytes()

            def passages(of: np.ndarray) -> tuple:
                seen: dict[bytes, int] = {}
                which = [seen.setdefault(raw[a:b], len(seen)) for a, b in zip(first[of].tolist(), last[of].tolist(), strict=True)]
                joined = b"".join(seen)
                runs = np.stack([np.array(which), keys[of], at[of], count[of]]).astype(np.int64)
                packed = compressed(joined)
                return row["block"], compressed(runs.tobytes()), binary([len(x) for x in seen], np.int64), len(joined), packed

            return table(by_bucket(hashes, buckets, passages), names, kinds)

        return send

    def repeats(self) -> Callable:
        def find(group: pa.Table) -> pa.Table:
            rows = group.drop_columns("bucket").to_pylist()
            contents: dict[bytes, int] = {}
            runs = []
            for number, row in enumerate(rows):
                data, starts = opened(row["sizes"], row["size"], row["texts"])
                raw, bounds = data.tobytes(), [*starts.tolist(), row["size"]]
                mine = np.array([contents.setdefault(raw[a:b], len(contents)) for a, b in zip(bounds, bounds[1:], strict=False)])
                packed = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(row["runs"]), "zstd").read(), np.int64).reshape(4, -1)
                runs.append(np.stack([mine[packed[0]], packed[1], packed[2], packed[3], np.full(packed.shape[1], number)]))
            which, keys, at, count, owner = np.concatenate(runs, axis=1)
            lengths = np.array([len(x) for x in contents])
            data = np.frombuffer(b"".join(contents), np.uint8)
            values, _, _, starts = self.units.split(data, np.cumsum(np.append(0, lengths))[:-1])
            windows = np.diff(np.append(starts, len(values))) - self.window + 1
            earliest = np.full(len(contents), LAST)
            np.minimum.at(earliest, which, keys)
            before = np.cumsum(np.append(0, windows))
            kinds = self.classify(values, np.arange(before[-1]) + np.repeat(starts - before[:-1], windows), self.window)
            least = np.full(int(kinds.max()) + 1, LAST)
            np.minimum.at(least, kinds, np.repeat(earliest, windows))
            least = least[kinds]
            # Every run again, window by window: does it start in an earlier document?
            offset = np.repeat(before[which] - np.cumsum(np.append(0, count))[:-1], count) + np.arange(count.sum())
            again = least[offset] < np.repeat(keys, count)
            position = np.repeat(at - np.cumsum(np.append(0, count))[:-1], count) + np.arange(count.sum())
            run = np.repeat(np.arange(len(count)), count)
            starts_run = again & ~np.append(False, again[:-1] & (run[1:] == run[:-1]))
            number = np.cumsum(starts_run)[again] - 1
            span_start, span_count = position[starts_run], np.bincount(number, minlength=int(starts_run.sum()))
            span_owner = owner[run[starts_run]]
            out = []
            for k, row in enumerate(rows):
                own = span_owner == k
                if own.any():
                    out.append((row["block"], binary(span_start[own], np.int64), binary(span_count[own], np.int64)))
            return table(out, "block starts counts", (pa.int64(), pa.binary(), pa.binary()))

        return find

    def drop_repeats(self, rest: list[str]) -> Callable:
        def drop(block: pa.Table, repeats: pa.Table) -> pa.Table:
            rows = block["rows"].combine_chunks().flatten()
            row = block.select(["lengths", "size", "texts"]).to_pylist()[0]
            data, text_starts = opened(row["lengths"], row["size"], row["texts"])
            values, begins, ends, unit_starts = self.units.split(data, text_starts)
            change = np.zeros(len(values) + 1, np.int32)
            for starts, counts in zip(repeats["starts"].to_pylist(), repeats["counts"].to_pylist(), strict=True):
                start = np.frombuffer(starts, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + np.frombuffer(counts, np.int64) + self.window - 1, -1)
            gone = np.cumsum(change, out=change)[:-1] > 0
            bounds = np.append(unit_starts, len(values))
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            opens[unit_starts[unit_starts < len(gone)]] = gone[unit_starts[unit_starts < len(gone)]]
            removed, spans = (np.searchsorted(np.flatnonzero(x), bounds) for x in (gone, opens))
            raw, kept = data.tobytes(), []
            for a, b in zip(bounds, bounds[1:], strict=False):
                if self.units.words:
                    stay = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join(raw[x:y] for x, y in zip(begins[stay].tolist(), ends[stay].tolist(), strict=True)))
                else:
                    kept.append(data[a:b][~gone[a:b]].tobytes())
            counts = [np.diff(x) for x in (bounds, removed, spans)]
            return pa.table(
                [*(rows.field(name) for name in rest), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(kept, pa.binary())],
                [*rest, "n_units", "n_removed", "n_spans", "kept"],
            )

        return drop


def by_bucket(hashes: np.ndarray, buckets: int, row: Callable[[np.ndarray], tuple]) -> list[tuple]:
    """A row for each bucket that some hash falls in: its number, and ``row`` of its positions."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    return [(int(k), *row(own)) for k, own in zip(used, np.split(order, starts[1:]), strict=True)] if len(used) else []


def shared_hashes(group: pa.Table) -> pa.Table:
    """Of each block's hashes in a bucket, those that another text has too."""
    codes = [np.frombuffer(x, np.uint32) for x in group["hashes"].to_pylist()]
    every = np.concatenate(codes)
    order = np.sort(every >> 1 << 1)
    repeated = np.unique(np.concatenate([order[1:][order[1:] == order[:-1]], every[every & 1 == 1] - 1]))
    rows = []
    for block, own in zip(group["block"].to_pylist(), codes, strict=True):
        own = own >> 1 << 1
        own = own[repeated[np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)] == own] if len(repeated) else own[:0]
        if len(own):
            rows.append((group["bucket"][0].as_py(), block, own.tobytes()))
    return table(rows, "bucket block hashes", (pa.int32(), pa.int64(), pa.binary()))


def without_repeats(documents: DataFrame, search: Search) -> DataFrame:
    """``documents`` with ``n_units``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (UTF-8 bytes, words joined by one space) in place of the text.

    A null text is an empty one. Null keys come after all others; rows with equal keys do
    not make each other repeat. Texts shorter than the window stay whole.
    """
    buckets = GROUPS * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(text_blocks(documents, search.text), "text_blocks", FILE_BLOCKS)
    fields = blocks.select("block", "lengths", "size", "texts")
    shared = fields.mapInArrow(search.send_hashes(buckets), "bucket int, block long, hashes binary")
    shared = shared.groupBy("bucket").applyInArrow(shared_hashes, "bucket int, block long, hashes binary")
    keys = F.transform("rows", lambda row: F.coalesce(row[search.key].cast("long"), F.lit(LAST))).alias("keys")
    by_block = blocks.select("block", "lengths", "size", "texts", keys).groupBy("block")
    around = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        search.send_passages(buckets), "bucket int, block long, runs binary, sizes binary, size long, texts binary"
    )
    repeats = around.groupBy("bucket").applyInArrow(search.repeats(), "block long, starts binary, counts binary")
    rest = [f.name for f in blocks.schema["rows"].dataType.elementType]
    schema = T.StructType(list(blocks.schema["rows"].dataType.elementType))
    for name, kind in (("n_units", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema.add(name, kind)
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(search.drop_repeats(rest), schema)
