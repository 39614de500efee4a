"""Partition-keyed Parquet writes and schema-fixed reads.

A write replaces exactly the partitions its rows fall in (dynamic partition
overwrite), so writing the same batch again after a restart replaces that batch and
adds nothing. Reads always pass a schema, so partition values such as hour ``07``
stay text and an empty or missing table reads as empty rather than failing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INGEST_COL = "ingest_batch"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; leave the rest."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_for_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write ``df`` as the output of stream batch ``batch_id`` (an ``ingest_batch`` partition)."""
    cols = list(partition_cols or []) + [INGEST_COL]
    overwrite_partitions(df.withColumn(INGEST_COL, F.lit(batch_id).cast("long")), path, cols)


def with_ingest(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(INGEST_COL, T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table under ``schema``; an absent table reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def create_if_absent(
    spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str] | None = None
) -> None:
    """Create an empty typed table at ``path`` unless something is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
