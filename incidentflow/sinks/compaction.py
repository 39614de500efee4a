"""Merging the archive's many small hourly files into few files per day.

The archive stays as it is. Merged days are written beside it, and a manifest says which folder
holds a day and up to which stream batch. Readers follow the newest complete manifest: a day's
merged files, and those small ones that came after them. So a run that stops anywhere changes
nothing, and each record is in exactly one of the files that count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.schema import INCIDENT_FIELDS
from incidentflow.sinks.archive import archive_schema
from incidentflow.sinks.store import INGEST_COL
from incidentflow.sinks.versions import VersionedTable

#: Most records in one merged file.
FILE_RECORDS = 250_000
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("through", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)
COLUMNS = [*INCIDENT_FIELDS, "batch_date", "batch_hour", "batch_time"]


class CompactedArchive:
    """The archive under ``archive``, read through the merged files under ``root``."""

    def __init__(self, spark: SparkSession, archive: str, root: str, file_records: int = FILE_RECORDS):
        self.spark = spark
        self.archive = archive
        self.root = root.rstrip("/")
        self.file_records = file_records
        self.manifest = VersionedTable(spark, f"{self.root}/manifest", MANIFEST_SCHEMA)

    def _merged_days(self) -> list:
        """The manifest: a row per day."""
        return self.manifest.read().collect()

    def _small_files(self, days: list) -> DataFrame:
        """Records that came after their day was merged, with their ``file``. The condition is on
        partition columns alone, so Spark opens no other files."""
        rows = self.spark.read.schema(archive_schema()).parquet(self.archive)
        if days:
            through = F.create_map(*[F.lit(x) for day in days for x in (day.batch_date, day.through)])
            rows = rows.where(F.col(INGEST_COL) > F.coalesce(F.try_element_at(through, F.col("batch_date")), F.lit(-1)))
        return rows.select(*COLUMNS, INGEST_COL, F.col("_metadata.file_path").alias("file"))

    def _merged_files(self, days: list) -> DataFrame:
        schema = T.StructType([f for f in archive_schema() if f.name != INGEST_COL])
        if not days:
            return self.spark.createDataFrame([], schema).select(*COLUMNS, F.lit(None).cast("string").alias("file"))
        paths = [f"{self.root}/days/{day.folder}/day={day.batch_date}" for day in days]
        return self.spark.read.schema(schema).parquet(*paths).select(*COLUMNS, F.col("_metadata.file_path").alias("file"))

    def read(self) -> DataFrame:
        """All archived records, each once, however far they are merged, and the ``file`` of each."""
        days = self._merged_days()
        return self._merged_files(days).unionByName(self._small_files(days).drop(INGEST_COL))

    def compact(self) -> int:
        """Merges every day that has small files of its own; returns how many days it were.

        The new files are counted and their checksums compared with the old ones' before the
        manifest names them.
        """
        days = self._merged_days()
        small = self._small_files(days)
        newer = {row.batch_date: row.through for row in small.groupBy("batch_date").agg(F.max(INGEST_COL).alias("through")).collect()}
        if not newer:
            return 0
        # What arrives from here on stays outside.
        through = F.create_map(*[F.lit(x) for day in newer.items() for x in day])
        small = small.where(F.col(INGEST_COL) <= F.try_element_at(through, F.col("batch_date")))
        rows = self._merged_files([day for day in days if day.batch_date in newer]).unionByName(small.drop(INGEST_COL))

        folder = uuid.uuid4().hex
        self._write_days(rows, f"{self.root}/days/{folder}")
        before = self._summary(rows)
        after = self._summary(self._merged_files([T.Row(batch_date=day, folder=folder) for day in newer]))
        if before != after:
            raise RuntimeError(f"merged files in {self.root}/days/{folder} differ from the archive, which stays as it is")
        kept = [tuple(day) for day in days if day.batch_date not in newer]
        merged = [(day, folder, ingest, after[day][0]) for day, ingest in newer.items()]
        self.manifest.write(self.spark.createDataFrame(kept + merged, MANIFEST_SCHEMA).coalesce(1))
        return len(newer)

    def _write_days(self, rows: DataFrame, path: str) -> None:
        """Numbers each day's records in the order of their hours, so that as many as fit go to each
        file. Hours are numbered in parts, none of which is much larger than a file."""
        largest = rows.groupBy("batch_date", "batch_hour").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        parts = -(-largest // self.file_records)
        content = rows.select(*COLUMNS, record_hash().alias("hash")).withColumn("part", F.pmod("hash", F.lit(parts)))
        cells = content.groupBy("batch_date", "batch_hour", "part").agg(F.count("*").alias("n"))
        earlier = F.sum("n").over(Window.partitionBy("batch_date").orderBy("batch_hour", "part")) - F.col("n")
        cells = cells.select("batch_date", "batch_hour", "part", earlier.alias("earlier"))
        own = F.row_number().over(Window.partitionBy("batch_date", "batch_hour", "part").orderBy("hash"))
        numbered = content.withColumn("own", own).join(cells, ["batch_date", "batch_hour", "part"])
        placed = numbered.withColumn("number", F.floor((F.col("earlier") + F.col("own") - 1) / self.file_records))
        ordered = placed.repartition("batch_date", "number").sortWithinPartitions("batch_date", "number", "batch_hour")
        # Merged days are read from several folders at once, so the date is also kept in the records.
        days = ordered.select(*COLUMNS, F.col("batch_date").alias("day"))
        days.write.option("maxRecordsPerFile", self.file_records).partitionBy("day").parquet(path)

    @staticmethod
    def _summary(rows: DataFrame) -> dict[str, tuple[int, int]]:
        """Per day, the number of records and a checksum of all their columns."""
        found = rows.groupBy("batch_date").agg(F.count("*").alias("n"), F.sum(record_hash().cast("decimal(20,0)")).alias("checksum"))
        return {row.batch_date: (row.n, row.checksum) for row in found.collect()}

    def report(self) -> DataFrame:
        """Per day: its records, distinct hours and incidents, and the files that hold them."""
        return self.read().groupBy("batch_date").agg(
            F.count("*").alias("records"),
            F.count_distinct("batch_hour").alias("hours"),
            F.count_distinct("incident_id").alias("incidents"),
            F.count_distinct("file").alias("files"),
        )


def record_hash() -> Column:
    return F.xxhash64(*COLUMNS)
