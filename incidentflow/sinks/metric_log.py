"""Per-batch metric logs: the top-N rows of each hourly batch and the per-batch
stolen-or-unknown count, keyed by batch time.

A log grows by whole writes, each in a folder of its own; of a batch written twice, the later
write counts, and a write that stopped midway does not. A job that keeps the counts of whole
days replaces these days instead, so that its log has one folder per day however often it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.schema import COUNT_LOG_SCHEMA, keyed_metric_schema
from incidentflow.sinks.store import overwrite_partitions, read_or_empty
from incidentflow.sinks.versions import VersionedTable

LOG_PARTITION = "batch_date"


def log_schema(key: str | None) -> T.StructType:
    return COUNT_LOG_SCHEMA if key is None else keyed_metric_schema(key)


def append_to_log(rows: DataFrame, path: str, key: str | None) -> None:
    """Add the rows of whole batches (``time``); they replace earlier rows of these batches."""
    VersionedTable(rows.sparkSession, path, log_schema(key)).write(rows)


def read_log(spark: SparkSession, path: str, key: str | None) -> DataFrame:
    rows = VersionedTable(spark, path, log_schema(key)).read_all()
    newest = rows.groupBy("time").agg(F.max("version").alias("version"))
    return rows.join(newest, ["time", "version"]).select(log_schema(key).fieldNames())


def replace_log_days(rows: DataFrame, path: str) -> None:
    """Replace every day (``batch_date``) that ``rows`` has with its rows."""
    overwrite_partitions(rows.repartition(LOG_PARTITION), path, [LOG_PARTITION])


def read_log_days(spark: SparkSession, path: str, key: str | None) -> DataFrame:
    schema = T.StructType([*log_schema(key), T.StructField(LOG_PARTITION, T.StringType())])
    return read_or_empty(spark, path, schema).drop(LOG_PARTITION)
