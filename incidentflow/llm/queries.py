"""The text jobs over stored tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    passages,
    prefix_tree,
    search,
    suffix_arrays,
    suffix_trees,
    token_counts,
    token_files,
    vectors,
    web_archive,
)
from incidentflow.llm.common import read_table, stored
from incidentflow.workspace import new_job_dir


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: Column) -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents exceed 512 tokens?"""
    return token_counts.token_counts(read_table(spark, tables, "documents"), tokenizer_file(), limit=512)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out quarter."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return language.identify(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous")
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer_file(), capacity=2048)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page archived with repeated payloads stored once, as read back from the archives."""
    path = new_job_dir(spark, "web_archives")
    web_archive.write_archives(read_table(spark, tables, "pages"), path)
    return web_archive.record_summaries(web_archive.read_archives(spark, path))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's training text, read back from where it is stored."""
    log = conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"), F.col("turn").alias("message"), "role", "text"
    )
    return chat.digests(stored(chat.transcripts(log), "transcripts"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how much of them does?"""
    found = decontamination.benchmark_hits(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """Every document less the words that repeat 50 words in a row of an earlier one."""
    found = passages.without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"), suffix_trees.search(window=50))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document less the bytes that repeat 50 bytes in a row of an earlier one."""
    found = passages.without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"), suffix_arrays.search(window=50))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings of a label are nearly the same?"""
    return vectors.near_duplicates(read_table(spark, tables, "embeddings"), similarity=0.98)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents share four fifths of their four-word shingles?"""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), threshold=0.8, shingle=4)


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's token ids start in the corpus, how many they are and their checksum,
    read back from the token files."""
    path = new_job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file(), end_id=0)
    found = token_files.with_global_starts(token_files.read_documents(spark, path, with_ids=False), path)
    return found.select(F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))


def documents_for_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    segments = search.stored_index(read_table(spark, tables, "documents"))
    return search.search(segments, read_table(spark, tables, "benchmark"), n=10)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, who shares it and what keeping it once saves."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    found = nodes.join(prefix_tree.ends_digests(ends), ["conv_id", "depth"], "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), digest.alias("ends_sha256")
    )
