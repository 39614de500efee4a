"""Token files read back as written; all texts are made up for the tests."""

import os
import struct
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incidentflow.llm import queries, token_files, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 3), st.integers(1, 700)), min_size=1, max_size=12))
def test_any_ids_come_back(runs):
    ids = np.concatenate([np.full(n, value, np.uint32) for value, n in runs])
    words, taken = token_files.coded_blocks(ids)
    assert taken.sum() == len(words)
    assert (token_files.decoded_blocks(words, taken)[: len(ids)] == ids).all()


def test_common_ids_share_words():
    # 15 bits each: four to a word, so 256 words for a block.
    assert token_files.coded_blocks(np.full(2048, 20_000, np.uint32))[1].tolist() == [256, 256]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["Some words, and <|endoftext|> more.", None, "", "é  ü\n\n", "word " * 3000, "Some words"]
    rows = [(10 * k % 7, text, "extra") for k, text in enumerate(texts)] + [(None, "no key", "x"), (3, "the same key", "x"), (None, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.mark.parametrize("file_ids", [1, 1 << 22])
def test_files_hold_documents_in_order(spark, documents, tmp_path, monkeypatch, file_ids):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    path = str(tmp_path / "files")
    token_files.write_token_files(documents, path, TOKENIZER, end_id=7)
    got = token_files.with_global_starts(token_files.read_documents(spark, path), path).collect()
    got.sort(key=lambda row: row.start)
    library, start = Tokenizer.from_file(TOKENIZER), 0
    assert [row.key for row in got] == sorted((r.doc_id for r in documents.collect()), key=lambda k: (k is not None, k or 0))
    stored = {r.text for r in documents.collect()}
    for row in got:
        ids = struct.unpack(f"<{len(row.ids) // 4}I", row.ids)
        assert (row.start, ids[-1]) == (start, 7)
        assert library.decode(ids[:-1], skip_special_tokens=False) in {text or "" for text in stored}
        start += len(ids)
    assert len(spark.read.format("binaryFile").load(path).select("path").collect()) >= (len(got) if file_ids == 1 else 1)


def test_no_documents_give_no_ids(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.stored_token_ids(spark, str(tmp_path)).count() == 0


def test_broken_files_are_told(spark, tmp_path):
    (tmp_path / "broken").write_bytes(b"simple8b " + b"0 " * 60)
    with pytest.raises(Exception, match="without its end mark"):
        token_files.read_documents(spark, str(tmp_path)).collect()


def test_cached_texts_take_little_memory():
    tracemalloc.start()
    try:
        cache = tokens.Cache(str.encode)
        for k in range(500_000):
            assert cache[f"word{k}"] == b"word%d" % k
        assert cache["long" * 1_000_000] == b"long" * 1_000_000
        assert tracemalloc.get_traced_memory()[0] < 60 << 20
    finally:
        tracemalloc.stop()


def test_texts_in_use_stay_cached(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 10)
    made = []
    cache = tokens.Cache(lambda text: made.append(text) or len(text))
    for k in range(200):
        assert cache["often"] == 5 and cache[f"once {k}"] == len(f"once {k}")
    assert made.count("often") == 1 and len(made) == 201
