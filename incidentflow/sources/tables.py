"""Batch readers for the stored tables, always under a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentflow.schema import EXPORT_LINES_SCHEMA, FEED_SCHEMA, metric_table_schema


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(location, name))


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """The queue feed as delivered: message_id, publish_time, ordering_key, producer, payload."""
    return read_table(spark, location, "feed_messages", FEED_SCHEMA)


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines of JSON-lines export files: file_name, line_no, line."""
    return read_table(spark, location, "export_lines", EXPORT_LINES_SCHEMA)


def metric_table_scan(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Load stored metric table ``name`` exactly as stored, under its fixed schema."""
    return read_table(spark, location, name, metric_table_schema(name))
