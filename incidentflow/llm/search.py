"""Ranked search for texts: the documents that match each query best, by integer BM25 scores.

The index is a table of segments, each with the postings of a few megabytes of text, so no text
moves between machines. Every segment is searched for all queries, and a task carries each
query's best scores from segment to segment, so that later ones skip more.

Within a segment the query's short posting lists are summed into one list. It joins the long
ones in a search by document: lists that cannot lift a document into the best ones by
themselves are only looked up for documents that other lists name.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from incidentflow.llm.common import slices, stored
from incidentflow.llm.decontamination import words

SEGMENT_BYTES = 8 << 20
#: Segments that a task holds at a time, when it stores them or searches them.
FILE_SEGMENTS = 2
#: Bytes of a text that are split into words at a time.
SPLIT_BYTES = 1 << 20
#: Queries are sent to the workers in blocks that end once they have so many terms.
BLOCK_TERMS = 200_000
#: Lists with fewer than one document in so many are summed up first.
SHORT_SHARE = 16
#: Documents that are scored side by side.
WINDOW = 4096
#: Stands for a null key inside tasks; it sorts behind all others.
NO_KEY = np.iinfo(np.int64).max

# Letters A to Z in lower case; other ASCII characters than letters and digits as spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

INDEX = "documents long, words long, keys binary, lengths binary, terms array<string>, sizes array<int>, numbers binary, counts binary"


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    text = text.translate(TERM_BYTES)
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + SPLIT_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of an inverted index over whole texts. Texts without a term, or null, are left out."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SEGMENT_BYTES):
            found, lengths = [], np.zeros(batch.num_rows, np.int64)
            for number, value in enumerate(batch.column("text").cast(pa.binary())):
                for terms in term_lists(value.as_py() or b""):
                    found.append(pa.array(terms, pa.binary()))
                    lengths[number] += len(terms)
            if not lengths.any():
                continue
            coded = pa.chunked_array(found, pa.binary()).dictionary_encode()
            terms = coded.chunk(coded.num_chunks - 1).dictionary
            codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks]).astype(np.int64)
            postings, counts = np.unique(codes * len(lengths) + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
            code, number = np.divmod(postings, len(lengths))
            keys = pc.fill_null(batch.column("key"), NO_KEY).to_numpy()
            whole = [0, len(terms)]
            columns = [
                pa.array([np.count_nonzero(lengths)]),
                pa.array([lengths.sum()]),
                pa.array([keys.tobytes()]),
                pa.array([lengths.tobytes()]),
                pa.ListArray.from_arrays(whole, terms.cast(pa.string())),
                pa.ListArray.from_arrays(whole, pa.array(np.bincount(code, minlength=len(terms)), pa.int32())),
                pa.array([number.astype(np.int32).tobytes()]),
                pa.array([counts.astype(np.int32).tobytes()]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["documents", "words", "keys", "lengths", "terms", "sizes", "numbers", "counts"])

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(segments, INDEX)


def stored_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The :func:`index` of ``documents``, stored in files of few segments."""
    return stored(index(documents, key, text), "search_index", FILE_SEGMENTS)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, n: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of documents that ``lists`` (ascending numbers, scores above 0) give
    ``least`` or more in total; of those, at least the ``n`` best and all that tie with them."""
    short = [x for x in lists if len(x[0]) * SHORT_SHARE < documents]
    sums = np.zeros(documents, np.int64)
    for numbers, scores in short:
        sums[numbers] += scores
    named = np.flatnonzero(sums)
    if len(named) >= n:
        least = max(least, np.partition(sums[named], -n)[-n])
    parts = [x for x in lists if len(x[0]) * SHORT_SHARE >= documents]
    if len(named):
        parts.append((named, sums[named]))
    parts.sort(key=lambda x: x[1].max())
    # The most that the first 1, 2, 3 ... lists add to a document.
    most = np.cumsum([scores.max() for _, scores in parts])
    best, totals = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, documents, WINDOW):
        # Documents that only the first lists name stay below the least score.
        optional = int(np.searchsorted(most, least))
        total = np.zeros(WINDOW, np.int64)
        for numbers, scores in parts[optional:]:
            a, b = np.searchsorted(numbers, [start, start + WINDOW])
            total[numbers[a:b] - start] += scores[a:b]
        found = np.flatnonzero(total)
        total = total[found]
        for k in reversed(range(optional)):
            able = total + most[k] >= least
            found, total = found[able], total[able]
            numbers, scores = parts[k]
            at = np.minimum(np.searchsorted(numbers, found + start), len(numbers) - 1)
            total = total + np.where(numbers[at] == found + start, scores[at], 0)
        best, totals = np.append(best, found + start), np.append(totals, total)
        if len(totals) >= n:
            least = max(least, np.partition(totals, -n)[-n])
        best, totals = best[totals >= least], totals[totals >= least]
    return best, totals


def search(segments: DataFrame, queries: DataFrame, n: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``n`` documents with the highest scores for each query: its key, ``rank``, ``doc_id`` and
    ``score``. Equal scores rank by ascending key, null keys last.

    ``segments`` is a :func:`stored_index`. Rows of ``queries`` with the same key are one query; a
    query without a term that some document holds has no result. All queries run over all
    documents, a block of them at a time.
    """
    corpus = segments.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    wanted = queries.select(F.col(key).alias("query"), F.explode(words(F.col(text))).alias("term")).distinct()
    held = segments.select(F.inline(F.arrays_zip("terms", "sizes"))).withColumnsRenamed({"terms": "term", "sizes": "size"})
    held = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("size").alias("held_by"))
    grouped = wanted.join(held, "term").groupBy("query").agg(F.collect_list(F.struct("term", "held_by")).alias("terms"))
    kind = wanted.schema["query"].dataType
    results = []
    for block in blocks(stored(grouped, "search_queries").toLocalIterator()):
        found = segments.mapInArrow(finder(block, corpus.documents, corpus.words, n, to_arrow_type(kind)), f"query {kind.simpleString()}, doc_id long, score long")
        results.append(stored(found, "search_results"))
    best = reduce(DataFrame.unionByName, results) if results else queries.sparkSession.createDataFrame([], f"query {kind.simpleString()}, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.col("query").alias(key), "rank", "doc_id", "score")


def blocks(queries: Iterable) -> Iterator[list]:
    block, terms = [], 0
    for query in queries:
        block.append(query)
        terms += len(query.terms)
        if terms >= BLOCK_TERMS:
            yield block
            block, terms = [], 0
    if block:
        yield block


def finder(queries: list, documents: int, words: int, n: int, kind: pa.DataType):
    """A task's search of its segments for ``queries`` (query, terms with the number of documents
    that hold them) in a corpus of so many documents and words."""
    held_by = {term.term: term.held_by for query in queries for term in query.terms}
    terms = {term: k for k, term in enumerate(held_by)}
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in held_by.values()]
    wanted = [(query.query, [terms[term.term] for term in query.terms]) for query in queries]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                keys, lengths = (np.frombuffer(segment[c].as_buffer(), np.int64) for c in ("keys", "lengths"))
                numbers, counts = (np.frombuffer(segment[c].as_buffer(), np.int32) for c in ("numbers", "counts"))
                ends = np.append(0, np.cumsum(segment["sizes"].values.to_numpy()))
                damping = 8 * (10 + 90 * lengths * documents // words)
                places = pc.index_in(pa.array(terms, pa.string()), value_set=segment["terms"].values).to_pylist()
                lists = {}
                for term, place in enumerate(places):
                    if place is not None and weights[term]:
                        own = slice(ends[place], ends[place + 1])
                        count = counts[own].astype(np.int64)
                        lists[term] = numbers[own], weights[term] * (1_000_000_000 * count // (1000 * count + damping[numbers[own]]))
                for k, (_, own_terms) in enumerate(wanted):
                    kept, scores = best[k]
                    found, totals = best_documents([lists[t] for t in own_terms if t in lists], len(keys), n, scores[-1] if len(scores) == n else 1)
                    if len(found):
                        kept, scores = np.append(kept, keys[found]), np.append(scores, totals)
                        order = np.lexsort((kept, -scores))[:n]
                        best[k] = kept[order], scores[order]
        sizes = [len(kept) for kept, _ in best]
        kept, scores = (np.concatenate([x[c] for x in best]) for c in (0, 1))
        query = pa.array([key for key, _ in wanted], kind).take(pa.array(np.repeat(np.arange(len(wanted)), sizes)))
        yield pa.RecordBatch.from_arrays([query, pa.array(kept, mask=kept == NO_KEY), pa.array(scores)], ["query", "doc_id", "score"])

    return find
