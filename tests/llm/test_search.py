"""Ranked search against scoring every document; all texts are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentflow.llm import search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def every_score(documents, queries, n):
    counted = [(key, Counter(terms(text))) for key, text in documents if terms(text)]
    words = sum(c.total() for _, c in counted)
    held_by = Counter(term for _, c in counted for term in c)
    for key, text in queries:
        scores = []
        for doc_id, count in counted:
            damping = 10 + 90 * count.total() * len(counted) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held_by[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * damping))
                for t in set(terms(text)) & set(count)
            )
            scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_key, doc_id) in enumerate(sorted(s for s in scores if s[0])[:n], 1):
            yield key, rank, None if no_key else doc_id, -score


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(3)
    vocabulary = ["the", "of", "Élan", "x1"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(draw.choices(vocabulary, [30, 20, 5, 5] + [1] * 60, k=draw.randrange(1, 60))) for _ in range(400)]
    return [*enumerate(texts), (7, texts[7]), (None, texts[8]), (900, None), (901, ""), (902, "-- !"), (903, "W1-w2_W3 " * 5000)]


@pytest.mark.parametrize("segment", [1 << 23, 2000])
def test_best_documents_of_every_query(spark, documents, monkeypatch, segment):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(search, "SPLIT_BYTES", 100)
    monkeypatch.setattr(search, "BLOCK_TERMS", 5)
    queries = [(1, "The w1, w2 and w3!"), (2, "the of"), (3, "ÉLAN Élan"), (4, None), (5, "unheard"), (6, "w5 " * 50 + "the")]
    table = spark.createDataFrame([(k, t, "x") for k, t in documents], "doc_id long, text string, score string").repartition(3)
    segments = search.stored(search.index(table), "search_index")
    found = search.search(segments, spark.createDataFrame(queries, "item_id long, text string"), n=5).collect()
    assert sorted(map(tuple, found)) == sorted(every_score(documents, queries, 5))


def test_skipping_keeps_the_best():
    draw = np.random.default_rng(4)
    for _ in range(50):
        n = int(draw.integers(1, 12_000))
        lists = []
        for share in (0.001, 0.01, 0.02, 0.3, 0.6, 0.9):
            numbers = np.flatnonzero(draw.random(n) < share)
            if len(numbers):
                lists.append((numbers, draw.integers(1, int(9 / share), len(numbers))))
        total = np.zeros(n, np.int64)
        for numbers, scores in lists:
            total[numbers] += scores
        numbers, scores = search.best_documents(lists, n, 10, 1)
        assert (total[numbers] == scores).all()
        assert sorted(scores)[-10:] == sorted(total[total > 0])[-10:]
        assert set(np.flatnonzero(total >= max(1, np.sort(total)[-10:][0]))) <= set(numbers.tolist())


def test_empty_tables(spark, documents):
    table = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.search(search.index(table.limit(0)), items).count() == 0
    assert search.search(search.index(table), items.limit(0)).count() == 0


def test_few_segments_are_held_at_a_time(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_BYTES", 2000)
    table = spark.createDataFrame(documents, "doc_id long, text string").coalesce(1)
    files = search.stored_index(table).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 5 and max(file["count"] for file in files) <= search.FILE_SEGMENTS
