"""Continuous decoding of message and export-file streams into typed incident tables,
with undecodable input set aside in a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.schema import INCIDENT_FIELDS
from incidentflow.sinks.store import INGEST_COL, read_or_empty, with_ingest, write_for_batch
from incidentflow.sources.exports import with_decoded_lines
from incidentflow.sources.feed import REASON_COL, with_decoded_payload
from incidentflow.streaming.fanout import run_to_end
from incidentflow.streaming.sources import numbered_lines


class DecodeStreamJob:
    """Decode each micro-batch once; decoded rows and rejects go to two tables."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], raw_cols: tuple[str, ...], kind: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.raw_cols = raw_cols
        self.kind = kind
        self.decoded_path = f"{self.root}/decoded"
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"
        self._decoded_schema = None

    def _decode(self, df: DataFrame) -> DataFrame:
        if self.kind == "messages":
            return with_decoded_payload(df)
        return with_decoded_lines(numbered_lines(df))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self._decode(batch)
        raw_only_if_rejected = [
            F.when(F.col(REASON_COL).isNotNull(), F.col(c)).alias(c) if c not in self.keys else F.col(c)
            for c in self.raw_cols
        ]
        staged = decoded.select(*raw_only_if_rejected, REASON_COL, *INCIDENT_FIELDS).persist()
        try:
            rejected = staged.where(F.col(REASON_COL).isNotNull()).select(
                *self.raw_cols, F.col(REASON_COL).alias("reason")
            )
            write_for_batch(rejected, self.quarantine_path, batch_id)
            decoded = staged.where(F.col(REASON_COL).isNull()).select(*self.keys, *INCIDENT_FIELDS)
            write_for_batch(decoded, self.decoded_path, batch_id)
        finally:
            staged.unpersist()

    def run(self, stream: DataFrame, timeout_s: float | None = None) -> DataFrame:
        empty = self.spark.createDataFrame([], stream.schema)
        schema = self._decode(empty).select(*self.keys, *INCIDENT_FIELDS).schema
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query, timeout_s)
        return read_or_empty(self.spark, self.decoded_path, with_ingest(schema)).drop(INGEST_COL)


def message_ingest_job(spark: SparkSession, root: str) -> DecodeStreamJob:
    return DecodeStreamJob(
        spark,
        root,
        keys=("message_id", "publish_time"),
        raw_cols=("message_id", "publish_time", "producer", "payload"),
        kind="messages",
    )


def export_ingest_job(spark: SparkSession, root: str) -> DecodeStreamJob:
    return DecodeStreamJob(
        spark, root, keys=("file_name", "line_no"), raw_cols=("file_name", "line_no", "line"), kind="lines"
    )
