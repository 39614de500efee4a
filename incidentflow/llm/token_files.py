"""Token ids in binary files: Simple-8b words behind a short header, readable at any block.

A file holds documents that follow each other in key order:

- a header of 96 ASCII characters: ``simple8b`` and the numbers in ``HEADER``, padded with spaces;
- the documents' keys and how many ids each has, as 64-bit integers;
- for every block of 1,024 ids, the number of the word it starts with, and the number of words;
- the words of 64 bits: four bits tell how many ids of how many bits the other 60 hold. An id
  too large to share a word has one to itself;
- the end mark ``ids.end\\n``.

All integers are little-endian, and every part starts at a multiple of eight bytes.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentflow.llm.common import slices
from incidentflow.llm.tokens import Encoder

#: How many ids of how many bits a word holds, by its first four bits.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024
#: A block in memory has room for the ids that its last word could hold beyond it.
ROOM = BLOCK + int(COUNTS[0])
#: A file is closed at the end of the document that brings it to so many ids.
FILE_IDS = 4 << 20
#: Blocks that are coded at a time.
GROUP = 256

HEADER_BYTES = 96
#: Names and digits of the header's numbers: the writing task, the file's number there, and how
#: many documents it holds, how many of them have a null key, and how many ids.
HEADER = {"part": 10, "number": 10, "documents": 12, "unnamed": 12, "ids": 16}
END_MARK = "ids.end\n"


def coded_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``ids`` and how many of them each block takes. Every word takes as many ids
    as it can; all blocks are worked on side by side."""
    n = -(-len(ids) // BLOCK)
    sizes = np.minimum(BLOCK, len(ids) - np.arange(n) * BLOCK)
    table = np.zeros((n, ROOM), np.uint32)
    table[:, :BLOCK] = np.pad(ids, (0, n * BLOCK - len(ids))).reshape(n, BLOCK)
    # Bits that the widest of the next 1, 2, 3 ... ids needs, from the exponents of real numbers.
    # What fits a dense word fits all less dense ones too, so how many words fit tells the densest.
    widest = np.maximum((table.astype(np.float32).view(np.int32) >> 23) - 126, 0).astype(np.uint8)
    selector, count = np.full((n, ROOM), 15, np.uint8), 1
    for s in range(14, -1, -1):
        more = int(COUNTS[s]) - count
        np.maximum(widest[:, :-more], widest[:, more:], out=widest[:, :-more])
        fits = widest <= int(WIDTHS[s])
        if not fits[:, :BLOCK].any():
            break
        selector -= fits
        count += more
    taken, block, at, steps = COUNTS[selector].ravel(), np.arange(n) * ROOM, np.zeros(n, np.int64), []
    while (at < sizes).any():
        steps.append(at)
        at = at + taken[block + np.minimum(at, BLOCK)]
    starts = np.array(steps, np.int64).reshape(len(steps), n).T
    used = starts < sizes[:, None]
    first = (starts + block[:, None])[used]
    selectors, flat = selector.ravel()[first], table.ravel()
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.flatnonzero(np.bincount(selectors)):
        own = np.flatnonzero(selectors == s)
        at, packed = first[own], words[own]
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            packed |= flat[at + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
        words[own] = packed
    return words, used.sum(axis=1)


def decoded_blocks(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of blocks that take ``lengths`` words each; the last block may end in zeros that
    are not ids."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    before = np.append(0, ends)[np.cumsum(lengths) - lengths]
    at = ends - COUNTS[selectors] + np.repeat(np.arange(len(lengths)) * ROOM - before, lengths)
    table = np.zeros(len(lengths) * ROOM, np.uint32)
    for s in np.flatnonzero(np.bincount(selectors)):
        own = np.flatnonzero(selectors == s)
        first, packed, mask = at[own], words[own], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            table[first + k] = packed >> np.uint64(k * WIDTHS[s]) & mask
    return table.reshape(-1, ROOM)[:, :BLOCK].ravel()


def file_bytes(part: int, number: int, keys: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A file without its end mark."""
    groups = [coded_blocks(ids[k : k + GROUP * BLOCK]) for k in range(0, len(ids), GROUP * BLOCK)]
    offsets = np.cumsum(np.concatenate([[0], *(taken for _, taken in groups)]), dtype="<i8")
    numbers = dict(zip(HEADER, (part, number, len(keys), keys.count(None), len(ids)), strict=True))
    header = "simple8b " + " ".join(f"{numbers[name]:0{digits}d}" for name, digits in HEADER.items())
    columns = [np.array([k or 0 for k in keys], "<i8"), np.array(lengths, "<i8"), offsets, *(words.astype("<u8") for words, _ in groups)]
    return header.ljust(HEADER_BYTES).encode() + b"".join(c.tobytes() for c in columns)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Writes the token ids of every text, each followed by ``end_id``, to files in the new folder
    ``path``, in ascending order of ``key`` over all files.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read. A null text
    counts as empty. Null keys come first; documents with equal keys keep the table's order.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, part, number = Encoder.of_worker(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys: list[int | None] = []
        lengths: list[int] = []
        held = bytearray()

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_bytes(part, number, keys, lengths, np.frombuffer(held, "<u4"))])], ["value"])

        for batch in slices(batches, "text"):
            for own, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                before = len(held)
                held += worker.encode(value or "")
                held += end
                keys.append(own)
                lengths.append((len(held) - before) // 4)
                if len(held) >= FILE_IDS * 4:
                    yield file()
                    number, keys, lengths, held = number + 1, [], [], bytearray()
        if keys:
            yield file()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("place"))
    ordered = rows.repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("key", "text")
    contents = ordered.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    # One row is one file, which Spark ends with the line separator.
    contents.write.option("maxRecordsPerFile", 1).option("lineSep", END_MARK).text(path)


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, number, ids, content) of every file."""
    files = spark.read.format("binaryFile").load(path)
    fields = F.split(F.substring("content", 1, HEADER_BYTES).cast("string"), " ")
    return files.select(*(fields[1 + list(HEADER).index(name)].cast("long").alias(name) for name in ("part", "number", "ids")), "content")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """A row per stored document: the file it is in (``part``, ``number``), its ``key``, how many
    ids of the file precede it (``start``), how many it has (``length``), their checksum (``crc32``,
    of 32-bit little-endian integers) and, unless left out, these integers (``ids``)."""
    schema = "part long, number long, key long, start long, length long, crc32 long" + (", ids binary" if with_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                if bytes(data[-len(END_MARK) :]) != END_MARK.encode():
                    raise ValueError("a token file without its end mark")
                part, number, count, unnamed, n = map(int, bytes(data[:HEADER_BYTES]).split()[1:])
                keys, lengths, rest = np.split(np.frombuffer(data[HEADER_BYTES : -len(END_MARK)], "<i8"), [count, 2 * count])
                offsets, words = np.split(rest, [-(-n // BLOCK) + 1])
                words, taken = words.view("<u8"), np.diff(offsets)
                groups = [decoded_blocks(words[offsets[k] : offsets[min(k + GROUP, len(taken))]], taken[k : k + GROUP]) for k in range(0, len(taken), GROUP)]
                ids, ends = memoryview(np.concatenate(groups)).cast("B"), np.append(0, np.cumsum(lengths))
                checksums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in itertools.pairwise(ends.tolist())]
                columns = [np.full(count, part), np.full(count, number), pa.array(keys, mask=np.arange(count) < unnamed), ends[:-1], lengths, checksums]
                if with_ids:
                    columns.append(pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]).cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [column.split()[0] for column in schema.split(", ")])

    return stored_files(spark, path).select("content").mapInArrow(documents, schema)


def with_global_starts(documents: DataFrame, path: str) -> DataFrame:
    """``documents``, rows that name their file, with ``start`` counted over all files before."""
    files = stored_files(documents.sparkSession, path).select("part", "number", "ids")
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("earlier_parts"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("number")) - F.col("ids")
    starts = files.select("part", "number", within.alias("earlier_files")).join(parts, "part")
    start = F.col("start") + F.col("earlier_files") + F.col("earlier_parts")
    return documents.join(starts, ["part", "number"]).withColumn("start", start).select(documents.columns)
