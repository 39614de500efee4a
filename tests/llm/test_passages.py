"""Memory of the search for repeated passages."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from incidentflow.llm import passages, suffix_arrays


@pytest.fixture(scope="module")
def block():
    """A block of 1,024 texts, made up of random letters."""
    text = np.random.default_rng(5).integers(97, 123, 4 << 20, dtype=np.uint8).tobytes()
    return {"block": 0, "lengths": np.full(1024, 4096).tobytes(), "size": len(text), "texts": passages.compressed(text)}


def peak_per_byte(run, size):
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / size
    finally:
        tracemalloc.stop()


def test_hashing_bytes_takes_little_more_than_the_text(block):
    send = suffix_arrays.search().send_hashes(4)
    batch = pa.RecordBatch.from_pylist([block])
    assert peak_per_byte(lambda: list(send(iter([batch]))), block["size"]) < 20


def test_dropping_bytes_takes_little_more_than_the_text(block):
    drop = suffix_arrays.search().drop_repeats(["doc_id"])
    text = pa.Table.from_pylist([{**block, "rows": [{"doc_id": k} for k in range(1024)]}])
    spans = pa.table({"block": [0], "starts": [np.array([10]).tobytes()], "counts": [np.array([5]).tobytes()]})
    found = []
    assert peak_per_byte(lambda: found.append(drop(text, spans)), block["size"]) < 20
    assert found[0]["n_removed"].to_pylist() == [54] + [0] * 1023
    assert found[0]["n_spans"].to_pylist() == [1] + [0] * 1023
