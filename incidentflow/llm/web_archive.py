"""Web archives (WARC 1.1) written and read as tables of bounded chunks.

A payload travels as rows of (record, chunk number, bytes), never as one value inside a task:
its digest is carried from chunk to chunk, and a payload of several chunks becomes several
records, the first and its continuations, as the format has it. A payload that appeared
before under another page is kept once; the other records refer to it.

Archives are text files whose line separator is the blank line that ends a record. A payload
that holds the mark between two records itself is split inside that mark, so readers can
split archives anywhere.
"""

from __future__ import annotations

import hashlib
import itertools
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 1 << 20
END = "\r\n\r\n"
FIRST_LINE = "WARC/1.1\r\n"
BETWEEN = (END + FIRST_LINE).encode()
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunks(pages: DataFrame, key: str, url: str, payload: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Rows (record, key, url, chunk, data); a record's chunks follow each other in order. A
    null payload is one empty chunk."""
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col(key).alias("key"), F.col(url).alias("url"), data.alias("data"))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("data") / size) - 1)
    return rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk")).select(
        "record", "key", "url", "chunk", F.substring(F.col("data"), (F.col("chunk") * size + 1).cast("int"), F.lit(size)).alias("data")
    )


def digests(parts: DataFrame) -> DataFrame:
    """Bytes and SHA-1 (base32) of each record from its chunks, which must follow each other."""

    key = parts.schema["key"].dataType

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, size, running = None, None, 0, hashlib.sha1()
        kinds = (pa.int64(), to_arrow_type(key), pa.int64(), pa.string())
        for batch in itertools.chain(batches, [None]):
            done = []
            columns = [batch.column(c) for c in ("record", "key", "data")] if batch else [[None], [None], [None]]
            for record, key_value, data in zip(*columns, strict=True):
                if current is not None and (data is None or record.as_py() != current):
                    done.append((current, own, size, b32encode(running.digest()).decode()))
                    size, running = 0, hashlib.sha1()
                if data is not None:
                    current, own = record.as_py(), key_value.as_py()
                    running.update(data.as_buffer())
                    size += len(data.as_buffer())
            rows = list(zip(*done, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["record", "key", "size", "digest"])

    schema = f"record long, key {key.simpleString()}, size long, digest string"
    return parts.select("record", "key", "data").mapInArrow(fold, schema)


def record_name(key: object, record: int) -> str:
    return f"<urn:page:{'' if key is None else key}:{record}>"


def header(fields: dict[str, object]) -> bytes:
    return (FIRST_LINE + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n").encode()


def cut_marks(data: bytes) -> list[bytes]:
    """``data`` in parts none of which holds the mark between two records."""
    parts, start = [], 0
    while (at := data.find(BETWEEN, start)) >= 0:
        parts.append(data[start : at + len(END) + 1])
        start = at + len(END) + 1
    return [*parts, data[start:]]


def write_archives(pages: DataFrame, path: str, least: int = 0, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes a record per row of ``pages`` to gzipped archives in the folder ``path``.

    Of records with equal payloads of ``least`` bytes or more, the one with the largest key (of
    equal keys, the last row) is a response and the others are revisits of it. Null keys are
    the smallest; a null URL is written as an empty one.
    """
    parts = chunks(pages, key, url, payload)
    known = digests(parts)
    kept = known.where(F.col("size") >= least).groupBy("digest").agg(F.max(F.struct("key", "record")).alias("kept"))
    kinds = known.join(kept, "digest", "left").select(
        "record", "size", "digest", F.when(F.col("kept.record") != F.col("record"), F.col("kept")).alias("kept")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, current, written = 0, None, 0
        for batch in batches:
            values = []
            for row in batch.to_pylist():
                if row["record"] != current:
                    current, segment, written = row["record"], 0, 0
                own, kept = record_name(row["key"], row["record"]), row["kept"]
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
                blocks = [b""] if kept else cut_marks(row["data"])
                if kept and row["chunk"]:
                    continue
                for data in blocks:
                    segment += 1
                    written += len(data)
                    whole = written == row["size"]
                    block = http + data if segment == 1 else data
                    fields = {
                        "WARC-Type": "revisit" if kept else "response" if segment == 1 else "continuation",
                        "WARC-Record-ID": own if segment == 1 else f"{own[:-1]}:{segment}>",
                        "WARC-Date": "1970-01-01T00:00:00Z",
                        "WARC-Target-URI": quote(row["url"] or "", safe=":/?#[]@!$&'()*+,;=%~") if segment == 1 else None,
                        "WARC-Payload-Digest": f"sha1:{row['digest']}" if segment == 1 else None,
                        "WARC-Profile": SAME_PAYLOAD if kept else None,
                        "WARC-Refers-To": record_name(kept["key"], kept["record"]) if kept else None,
                        "WARC-Segment-Number": None if kept or segment == 1 and whole else segment,
                        "WARC-Segment-Origin-ID": own if segment > 1 else None,
                        "WARC-Segment-Total-Length": len(http) + row["size"] if segment > 1 and whole else None,
                        "Content-Type": "application/http; msgtype=response" if segment == 1 else None,
                        "Content-Length": len(block),
                    }
                    values.append(header(fields) + block)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

    joined = parts.join(kinds, "record").sortWithinPartitions("record", "chunk")
    lines = joined.mapInArrow(render, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record segment: record, segment, fields, http (the HTTP header) and data."""
    raw = spark.read.option("lineSep", BETWEEN.decode()).text(path).select(F.col("value").cast("binary").alias("value"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("value").to_pylist():
                head, _, block = value.removeprefix(FIRST_LINE.encode()).partition(END.encode())
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                length = int(fields["Content-Length"])
                if len(block) < length or block[length:] not in (b"", END.encode()):
                    raise ValueError(f"broken archive record {fields['WARC-Record-ID']}")
                block = block[:length]
                http, data = b"", block
                if fields["WARC-Type"] != "continuation":
                    http, _, data = block.partition(END.encode())
                record = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                found.append((record, int(fields.get("WARC-Segment-Number", 0)), list(fields.items()), http.decode(), data))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["record", "segment", "fields", "http", "data"])

    return raw.mapInArrow(parse, "record string, segment long, fields map<string,string>, http string, data binary")


def key_in(name: Column) -> Column:
    """The page key inside a record's name."""
    return F.nullif(F.split_part(name, F.lit(":"), F.lit(3)), F.lit("")).cast("long")


def record_summaries(segments: DataFrame) -> DataFrame:
    """A row per archived record: page_id, payload_bytes, payload_digest, record_type and
    refers_to. Digests of responses are computed from the payload as read, segment by segment;
    a revisit has those of the payload it stands for."""
    first = segments.where(F.col("segment") <= 1).select(
        F.col("record").alias("name"),
        key_in(F.col("record")).alias("page_id"),
        F.col("fields")["WARC-Type"].alias("record_type"),
        key_in(F.col("fields")["WARC-Refers-To"]).alias("refers_to"),
        F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1).alias("stated"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long").alias("stated_bytes"),
    )
    payloads = segments.where(F.col("fields")["WARC-Type"] != "revisit").select(
        F.xxhash64("record").alias("record"), F.col("record").alias("key"), "segment", "data"
    )
    read = digests(payloads.repartition("record").sortWithinPartitions("record", "key", "segment"))
    joined = first.join(read, F.col("name") == F.col("key"), "left")
    return joined.select(
        "page_id",
        F.coalesce("size", "stated_bytes").alias("payload_bytes"),
        F.coalesce("digest", "stated").alias("payload_digest"),
        "record_type",
        "refers_to",
        (F.coalesce("digest", "stated") == F.col("stated")).alias("intact"),
    )
