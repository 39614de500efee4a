"""The stages of corpus cleaning: each takes documents and returns those it keeps, with the
same columns, or for packing the places of their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.llm import decontamination, language, near_duplicates, packing, passages, suffix_arrays
from incidentflow.llm.common import read_table, stored
from incidentflow.llm.queries import tokenizer_file

#: Repeated passages are dropped from this length on; 50 words are hardly ever shorter.
PASSAGE_BYTES = 200
ROW = "row in the table"


def set_apart(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``others``, where no name can clash."""
    return documents.select("doc_id", "text", F.struct(*[c for c in documents.columns if c != "text"]).alias("others"))


def put_back(found: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` from what :func:`set_apart` made."""
    return found.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns])


def in_known_language(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go. Where no document
    has a label to learn from, all that have a letter stay."""
    model = language.fit(documents)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(set_apart(documents), model).where(F.col("lang_pred") != language.UNDETERMINED)
    return put_back(found, documents)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document, the first, of each group with four fifths of their five-word shingles in
    common. Rows are told apart by their place in the table, so ids may repeat or be null.
    The places are stored, because a second reading may split the files in another way."""
    numbered = stored(documents.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")
    found = near_duplicates.near_duplicates(numbered, threshold=0.8, shingle=5, key=ROW)
    return numbered.join(found.where("kept").select(ROW), ROW, "left_semi").select(documents.columns)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents less the passages of 50 words or so that an earlier one has too.
    A document that has nothing else goes; a character cut in two goes with the passage."""
    found = passages.without_repeats(set_apart(documents), suffix_arrays.search(window=PASSAGE_BYTES))
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    whole = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(text)
    kept = put_back(found.where("n_removed = 0 or n_removed < n_units").withColumn("text", whole), documents)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else kept


def without_benchmark_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents without ten words in a row of a benchmark item. Items of fewer words are left
    out: they may be common words. Documents that share an id, or have none, stay or go together."""
    benchmark = read_table(spark, tables, "benchmark")
    items = benchmark.where(F.size(decontamination.words(F.col("text"))) >= decontamination.WINDOW)
    hits = decontamination.benchmark_hits(documents.select("doc_id", "text"), items)
    hit = hits.where("n_hit > 0").select(F.col("doc_id").alias("hit_id"))
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def packed(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack(documents, tokenizer_file(), capacity=2048)
