"""Cleans a document table for language-model training, stage by stage.

Each stage gets what the one before kept, written to the shared folder in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from incidentflow.llm import stages
from incidentflow.llm.common import read_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language", stages.in_known_language),
    ("near_duplicates", stages.without_near_duplicates),
    ("repeated_passages", stages.without_repeated_passages),
    ("benchmark_passages", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of ``tables`` after all stages: their tokens' places in training sequences."""
    documents = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables), name)
    return documents
