"""Running totals without ``MERGE``, for streams and for closed batches.

A stream's totals lie in two places that are written in turn. Micro-batch ``n`` reads the newest
complete totals below ``n``, adds its counts and writes the other place. Replaying ``n`` gives
the same totals from the same base, readers never see half of them, and however long the
stream runs there are two sets of files to look at.

Where batches are closed before they are counted, a history keeps the totals after each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.operators.merge import merge_add_counts
from incidentflow.schema import keyed_metric_schema
from incidentflow.sinks.paths import path_exists
from incidentflow.sinks.store import create_if_absent, read_or_empty
from incidentflow.sinks.versions import VersionedTable

SNAPSHOT_COL = "snapshot"


class TotalsStore:
    """Keyed running totals ``(key, count, time)`` of a stream."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.key = key
        self.root = root.rstrip("/")
        self.places = [f"{self.root}/totals_{k}" for k in range(2)]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*keyed_metric_schema(self.key), T.StructField(SNAPSHOT_COL, T.LongType())])

    def init(self) -> None:
        """Create the empty typed table unless there is one."""
        if not any(path_exists(self.spark, place) for place in self.places):
            create_if_absent(self.spark, self.places[0], self.schema)

    def _newest(self, below: int | None = None) -> str | None:
        """The place of the newest complete totals, of those before micro-batch ``below``."""
        found = []
        for place in self.places:
            if path_exists(self.spark, f"{place}/_SUCCESS"):
                snapshot = self.spark.read.schema(self.schema).parquet(place).agg(F.max(SNAPSHOT_COL)).first()[0]
                snapshot = -1 if snapshot is None else snapshot
                if below is None or snapshot < below:
                    found.append((snapshot, place))
        return max(found)[1] if found else None

    def _read(self, place: str | None) -> DataFrame:
        rows = self.spark.createDataFrame([], self.schema) if place is None else self.spark.read.schema(self.schema).parquet(place)
        return rows.drop(SNAPSHOT_COL)

    def current(self) -> DataFrame:
        """The newest complete totals."""
        return self._read(self._newest())

    def apply(self, batch_id: int, delta: DataFrame, time_rule: str = "latest") -> None:
        """Add the counts ``delta`` ``(key, count, time)`` of micro-batch ``batch_id``."""
        base = self._newest(below=batch_id)
        merged = merge_add_counts(self._read(base), delta, self.key, time_rule)
        target = self.places[0] if base == self.places[1] else self.places[1]
        merged.withColumn(SNAPSHOT_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(target)


class TotalsHistory:
    """Keyed totals after every batch: ``(key, count, time)`` whenever a batch changed a key.

    Each load starts with all keys' totals before it, so the newest one alone has the current
    totals, and any earlier batch's can still be read.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.key = key
        self.loads = VersionedTable(spark, root, keyed_metric_schema(key))

    def fold(self, counts: DataFrame) -> None:
        """Add the full counts ``(key, count, time)`` of any number of batches, all in one job.

        Batches up to the newest one stored are taken as replays and change nothing.
        """
        newest = self.loads.read().agg(F.max("time")).first()[0]
        fresh = counts if newest is None else counts.where(F.col("time") > newest)
        if fresh.isEmpty():
            return
        base = self.current()
        so_far = F.sum("count").over(Window.partitionBy(self.key).orderBy("time")).cast("long")
        self.loads.write(base.unionByName(fresh.select(base.columns)).withColumn("count", so_far))

    def current(self) -> DataFrame:
        return self._newest_rows(self.loads.read())

    def snapshot(self, time: str) -> DataFrame:
        """The totals as they were after the batch of ``time``."""
        return self._newest_rows(self.loads.read_all().where(F.col("time") <= time))

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.max_by("count", "time").alias("count"), F.max("time").alias("time"))


TOTALS_TABLES = (("state", "state_totals"), ("city_or_county", "city_or_county_totals"))


def init_totals_tables(spark: SparkSession, location: str) -> None:
    """Create the state and city running-totals tables under ``location``, empty and
    typed, unless they already exist; existing tables are left untouched."""
    for key, table in TOTALS_TABLES:
        create_if_absent(spark, f"{location.rstrip('/')}/{table}", keyed_metric_schema(key))


def read_totals_tables(spark: SparkSession, location: str) -> DataFrame:
    """Both totals tables as ``(table, key, count, time)`` rows, as stored."""
    parts = [
        read_or_empty(spark, f"{location.rstrip('/')}/{table}", keyed_metric_schema(key)).select(
            F.lit(key).alias("table"), F.col(key).alias("key"), "count", "time"
        )
        for key, table in TOTALS_TABLES
    ]
    return parts[0].unionByName(parts[1])
