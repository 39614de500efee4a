"""Language identification by error-correcting output codes over byte n-grams.

Each language has a codeword of bits, and each bit a binary classifier of its own that tells
the languages with a 1 there from those with a 0 by the n-grams of a text. A text gets the
language whose codeword lies nearest to the predicted bits, where a bit counts as much as its
classifier proved right for that language; so single wrong bits do not decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.llm.common import slices

UNDETERMINED = "und"
#: n-gram sizes in bytes, and buckets that each size's n-grams are hashed to.
SIZES, BUCKETS = (2, 3, 4), 1 << 15
#: Labelled documents per language that the classifiers learn from, about as many at most.
EXAMPLES = 2_000
#: Below this lead of the nearest codeword's score over the next, a text counts as ambiguous.
LEAD = 0.2
LETTER = regex.compile(r"\p{L}")
# ASCII letters stand for themselves, other ASCII characters for a space.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: every way to split up to six languages in two, else
    random splits, 15 for each doubling of their number."""
    if languages <= 6:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if languages == 1 or split >> k & 1 else -1 for split in splits] for k in range(languages)])
    draws = np.random.default_rng(7).random((languages, 15 * math.ceil(math.log2(languages)))).argsort(axis=0)
    return np.where(draws < languages // 2, 1, -1)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams (a column per size) at each byte of the texts' letters, and
    where each text begins."""
    plain = [b" " + b" ".join(t.lower().encode().translate(LETTERS_ONLY).split()) + b" " for t in (x or "" for x in texts)]
    starts = np.cumsum([0, *map(len, plain)])[:-1]
    data = np.frombuffer(b"".join(plain) + bytes(max(SIZES)), np.uint8).astype(np.uint64)
    out, value = [], data
    for size in range(2, max(SIZES) + 1):
        value = value[:-1] << np.uint64(8) | data[size - 1 :]
        if size in SIZES:
            mixed = value[: len(data) - max(SIZES)] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)
            out.append(mixed.astype(np.int64) + BUCKETS * SIZES.index(size))
    return np.stack(out, axis=1), starts


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # n-gram bucket x bit: log odds
    trust: np.ndarray  # language x bit

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """Text x bit: how clearly the bit is 1 (positive) or 0."""
        grams, starts = ngrams(texts)
        total = sum(np.add.reduceat(self.weights[grams[:, k]], starts, axis=0) for k in range(len(SIZES)))
        length = np.diff([*starts, len(grams)])[:, None]
        return total / np.sqrt(length)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether the next language is close."""
        agreement = self.margins(texts)[:, None, :] * self.codes
        loss = (np.logaddexp(0, -agreement) * self.trust).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        scores = odds / odds.sum(axis=1, keepdims=True)
        ranked = np.sort(scores, axis=1)
        best = scores.argmax(axis=1)
        close = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0) < LEAD
        known = np.array([bool(t and LETTER.search(t)) for t in texts], dtype=bool)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)]
        return names, np.where(known, ranked[:, -1], 0.0), close | ~known


def fit(examples: DataFrame, text: str = "text", label: str = "lang", most: int = EXAMPLES) -> Model | None:
    """Learns from about ``most`` rows per language with a text and a label, chosen by a hash of
    the text; None where there are none."""
    rows = examples.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    names = sorted(counts)
    share = F.create_map(*[F.lit(x) for name in names for x in (name, most / counts[name])])
    number = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, k)])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)
    chosen = chosen.select("text", number[F.col("label")].cast("long").alias("label"))
    n_buckets = BUCKETS * len(SIZES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(names), n_buckets), dtype=np.int64)
        for batch in slices(batches, "text", 1 << 20):
            grams, starts = ngrams(batch.column("text").to_pylist())
            owner = np.repeat(batch.column("label").to_numpy(), np.diff([*starts, len(grams)]))
            for k in np.unique(owner):
                seen[k] += np.bincount(grams[owner == k].ravel(), minlength=n_buckets)
        label, bucket = np.nonzero(seen)
        for k in range(0, len(label), 100_000):
            at = slice(k, k + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(label[at]), pa.array(bucket[at]), pa.array(seen[label[at], bucket[at]])], ["label", "bucket", "n"])

    table = chosen.mapInArrow(count, "label long, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((len(names), n_buckets))
    seen[table["label"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    codes = codewords(len(names))
    by_size = seen.reshape(len(names), len(SIZES), BUCKETS) + 0.5
    share_of = (by_size / by_size.sum(axis=2, keepdims=True)).reshape(len(names), n_buckets)
    ones, zeros = (codes > 0) / np.maximum(1, (codes > 0).sum(axis=0)), (codes < 0) / np.maximum(1, (codes < 0).sum(axis=0))
    floor = 1e-9
    weights = np.log(share_of.T @ ones + floor) - np.log(share_of.T @ zeros + floor)
    model = Model(names, codes, weights.astype(np.float32), np.ones(codes.shape))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            right = model.margins(batch.column("text").to_pylist()) * codes[batch.column("label").to_numpy()] > 0
            label = np.repeat(batch.column("label").to_numpy(), codes.shape[1])
            bit = np.tile(np.arange(codes.shape[1]), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bit), pa.array(right.ravel().astype(float))], ["label", "bit", "right"])

    trust = np.full(codes.shape, 0.5)
    for row in chosen.mapInArrow(test, "label long, bit long, right double").groupBy("label", "bit").agg(F.avg("right").alias("right")).collect():
        trust[row.label, row.bit] = max(row.right, 0.01)
    return Model(names, codes, model.weights, trust / trust.sum(axis=1, keepdims=True) * codes.shape[1])


def identify(documents: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``, which
    replace columns of those names.

    A null text or one without a letter is ``und`` with score 0, and so is every text where
    there was nothing to learn from.
    """
    added = {"lang_pred": "string", "lang_score": "double", "lang_ambiguous": "boolean"}
    rows = documents.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            names, scores, close = model.predict(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(close)], [*batch.schema.names, *added]
            )

    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0), "lang_ambiguous": F.lit(True)})
    schema = T.StructType(list(rows.schema))
    for name, kind in added.items():
        schema.add(name, kind)
    return rows.mapInArrow(predict, schema)
