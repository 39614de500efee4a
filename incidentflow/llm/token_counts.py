"""Token counts of whole texts without moving text or words between machines.

A first pass finds the frequent pieces of text; their token counts make a small table that
every worker gets. A second pass sums the counts of each text's pieces: most are in the
table, the others are encoded once per worker and then come from its cache.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.common import byte_lengths, slices
from incidentflow.llm.tokens import Cache, Encoder

#: Pieces in the table of frequent ones; it bounds what is sent to the workers.
TABLE_ENTRIES = 50_000
#: A task reports pieces that make up at least this share of its text, so 20,000 at most.
LEAST_SHARE = 1 / 20_000
#: Pieces that a task counts before it lets the rarest go.
COUNTED_ENTRIES = 1_000_000


def frequent_pieces(documents: DataFrame, text: str) -> list[str]:
    """The pieces (texts between spaces) most frequent over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total, floor = 0, 0
        for batch in slices(batches, "text"):
            for value in batch.column("text").to_pylist():
                pieces = (value or "").split(" ")[1:]
                total += len(pieces)
                seen.update(pieces)
            while len(seen) > COUNTED_ENTRIES:
                floor += 1
                seen = Counter({k: n for k, n in seen.items() if n > floor})
        often = [(k, n) for k, n in seen.items() if n >= total * LEAST_SHARE]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["piece", "n"]
        )

    counts = documents.select(F.col(text).alias("text")).mapInArrow(count, "piece string, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(TABLE_ENTRIES)
    return [row.piece for row in top.collect()]


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read. Counts equal
    the library's for the whole text, without added special tokens. A null text counts as
    empty; repeated rows and null keys come back as they are.
    """
    encoder = Encoder(tokenizer)
    known = {piece: len(encoder.encode_piece(piece)) // 4 for piece in frequent_pieces(documents, text)}
    table = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Encoder.of_worker(tokenizer)
        cache = Cache(lambda piece: len(worker.encode_piece(piece)) // 4)
        frequent = table.value

        def tokens(value: str | None) -> int:
            if not value:
                return 0
            if not worker.in_pieces(value):
                return len(worker.encode(value)) // 4
            first, *rest = value.split(" ")
            known = list(map(frequent.get, rest))
            total = sum(filter(None, known))
            if None in known:
                total += sum(cache[piece] for piece, n in zip(rest, known, strict=True) if n is None)
            return total + len(worker.encode_plain(first)) // 4

        for batch in slices(batches, "text"):
            texts = batch.column("text")
            n = [tokens(value) for value in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(byte_lengths(texts)), pa.array(n, pa.int64()), pa.array([x > limit for x in n])],
                ["key", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("key", key)
