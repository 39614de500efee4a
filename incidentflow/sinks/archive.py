"""The incident archive: every decoded record, partitioned by the date and hour of its
batch time, so a date or hour filter reads only the matching folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.functions import batch_time as bt
from incidentflow.schema import INCIDENT_FIELDS, typed_incident_schema
from incidentflow.sinks.store import INGEST_COL, read_or_empty, with_ingest, write_for_batch

ARCHIVE_PARTITIONS = ["batch_date", "batch_hour"]


def archive_schema() -> T.StructType:
    fields = list(typed_incident_schema().fields) + [
        T.StructField("batch_time", T.StringType()),
        T.StructField("batch_date", T.StringType()),
        T.StructField("batch_hour", T.StringType()),
    ]
    return with_ingest(T.StructType(fields))


def archive_rows(decoded: DataFrame, ts: str = "publish_time") -> DataFrame:
    """The 28 fields plus the batch time text and its date and hour partitions."""
    end = bt.batch_end_seconds(F.col(ts))
    return decoded.select(
        *INCIDENT_FIELDS,
        bt.format_batch_time(end).alias("batch_time"),
        bt.format_batch_date(end).alias("batch_date"),
        bt.format_batch_hour(end).alias("batch_hour"),
    )


#: Records of one hour that a task writes.
TASK_RECORDS = 500_000


def write_archive(decoded: DataFrame, root: str, batch_id: int, ts: str = "publish_time", largest_hour: int = 0) -> None:
    """Archive the records of stream batch ``batch_id``; rewriting it replaces it.

    Hours are dealt out over the session's shuffle partitions. One with many records, as
    ``largest_hour`` tells of the largest, is split over several tasks and files.
    """
    part = F.pmod(F.xxhash64("incident_id", "incident_url", "notes"), F.lit(max(1, -(-largest_hour // TASK_RECORDS))))
    writers = int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = archive_rows(decoded, ts).repartition(writers, *ARCHIVE_PARTITIONS, part)
    write_for_batch(rows, root, batch_id, ARCHIVE_PARTITIONS)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive read back: 28 fields, batch_date, batch_hour and batch_time."""
    return read_or_empty(spark, root, archive_schema()).drop(INGEST_COL).select(
        *INCIDENT_FIELDS, "batch_date", "batch_hour", "batch_time"
    )
