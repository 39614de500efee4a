"""Counts per hourly batch and key that a stream adds to, as late messages reach earlier hours.

Each day has two places that are written in turn, as running totals have: a micro-batch adds its
counts to the newest ones before it. It opens only the days that it has messages of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.functions import batch_time as bt
from incidentflow.sinks.paths import child_names, path_exists
from incidentflow.sinks.store import overwrite_partitions

BATCH_COL = "batch_end"
DAY, PLACE = "batch_date", "place"
COLUMNS = ["metric", "key", BATCH_COL, "count"]
SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField(BATCH_COL, T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("micro_batch", T.LongType()),
        T.StructField(DAY, T.StringType()),
        T.StructField(PLACE, T.IntegerType()),
    ]
)


class HourlyCounts:
    """(metric, key, batch_end, count) under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self, days: list[str] | None) -> DataFrame:
        if days is None:
            days = [name.removeprefix(f"{DAY}=") for name in child_names(self.spark, self.path) if name.startswith(DAY)]
        folders = [folder for day in days if path_exists(self.spark, folder := f"{self.path}/{DAY}={day}")]
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).option("basePath", self.path).parquet(*folders)

    @staticmethod
    def _newest(rows: DataFrame, below: int | None) -> dict[str, int]:
        """The place of each day's newest counts, of those before micro-batch ``below``."""
        if below is not None:
            rows = rows.where(F.col("micro_batch") < below)
        found = rows.groupBy(DAY).agg(F.max_by(PLACE, "micro_batch").alias(PLACE)).collect()
        return {row[DAY]: row[PLACE] for row in found}

    @staticmethod
    def _in(rows: DataFrame, places: dict[str, int]) -> DataFrame:
        return rows.where(F.concat_ws("/", DAY, PLACE).isin([f"{day}/{place}" for day, place in places.items()]))

    def current(self, days: list[str] | None = None) -> DataFrame:
        """The newest counts of all hours, or of those on ``days``."""
        rows = self._rows(days)
        return self._in(rows, self._newest(rows, None)).select(COLUMNS)

    def add(self, counts: DataFrame, batch_id: int, days: list[str]) -> None:
        """Add the ``counts`` of micro-batch ``batch_id``, which has messages of ``days``."""
        rows = self._rows(days)
        base = self._newest(rows, batch_id)
        every = self._in(rows, base).select(COLUMNS).unionByName(counts.select(COLUMNS))
        merged = every.groupBy("metric", "key", BATCH_COL).agg(F.sum("count").cast("long").alias("count"))
        used = [day for day, place in base.items() if place == 0]
        merged = merged.withColumn("micro_batch", F.lit(batch_id).cast("long")).withColumn(DAY, bt.format_batch_date(F.col(BATCH_COL)))
        placed = merged.withColumn(PLACE, F.col(DAY).isin(used).cast("int"))
        overwrite_partitions(placed.repartition(DAY), self.path, [DAY, PLACE])
