"""Jobs over JSON-lines export files (``export_lines``: one row per file line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.operators.merge import collapse_duplicate_totals, merge_add_counts
from incidentflow.operators.ranking import count_by
from incidentflow.schema import INCIDENT_FIELDS, keyed_metric_schema, loose_incident_schema, typed_incident_schema
from incidentflow.sinks.store import overwrite_partitions, read_or_empty
from incidentflow.sinks.versions import VersionedTable
from incidentflow.sources.exports import decode_export_lines, rejected_export_lines
from incidentflow.sources.tables import metric_table_scan, read_export_lines
from incidentflow.workspace import new_job_dir


def _quarantine(spark: SparkSession, lines: DataFrame, job: str) -> None:
    rejected_export_lines(lines).write.mode("overwrite").parquet(new_job_dir(spark, f"{job}_quarantine"))


def quarantined_export_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines that do not decode, with file, line number, text and reason."""
    return rejected_export_lines(read_export_lines(spark, tables))


def json_scan_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines decoded under the typed schema loaded from its schema document."""
    lines = read_export_lines(spark, tables)
    _quarantine(spark, lines, "json_scan_typed")
    return decode_export_lines(lines, on_error="quarantine", schema=typed_incident_schema())


def json_scan_loose(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines decoded with every field as text but ``congressional_district``."""
    lines = read_export_lines(spark, tables)
    _quarantine(spark, lines, "json_scan_loose")
    return decode_export_lines(lines, on_error="quarantine", schema=loose_incident_schema(), loose=True)


def load_exports_into_archive(lines: DataFrame, archive: str) -> None:
    """Decode export lines into the archive, one partition per export file, so loading
    a file again replaces its rows."""
    decoded = decode_export_lines(lines.repartition("file_name"), on_error="quarantine")
    overwrite_partitions(decoded.withColumnRenamed("file_name", "export_file"), archive, ["export_file"])


def read_export_archive(spark: SparkSession, archive: str) -> DataFrame:
    schema = decode_export_lines(spark.createDataFrame([], "file_name string, line_no int, line string")).schema
    stored = schema.fieldNames()
    renamed = [("export_file" if c == "file_name" else c) for c in stored]
    fields = [T.StructField(n, f.dataType) for n, f in zip(renamed, schema.fields)]
    rows = read_or_empty(spark, archive, T.StructType(fields))
    return rows.select(F.col("export_file").alias("file_name"), "line_no", *INCIDENT_FIELDS)


def backfill_archive_from_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Load the export files into an archive twice (the second load replaces the first)."""
    lines = read_export_lines(spark, tables)
    _quarantine(spark, lines, "backfill_archive")
    archive = new_job_dir(spark, "export_archive")
    for _ in range(2):
        load_exports_into_archive(lines, archive)
    return read_export_archive(spark, archive)


LOADED_TOTALS_SCHEMA = T.StructType([*keyed_metric_schema("state"), T.StructField("loaded_file", T.StringType())])


class LoadedTotals:
    """State totals that export files are added to, stored together with the names of these files,
    so that a file counts once however often it is loaded or a load stops midway."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, LOADED_TOTALS_SCHEMA)

    def start_from(self, totals: DataFrame) -> None:
        """Store ``totals`` ``(state, count, time)`` as they are before any load."""
        self.table.write(totals.withColumn("loaded_file", F.lit(None).cast("string")))

    def totals(self) -> DataFrame:
        return self.table.read().where("loaded_file is null").drop("loaded_file")

    def load(self, lines: DataFrame, quarantine: str) -> int:
        """Add the decoded ``lines`` of files not loaded before; returns how many files it were.

        The new counts take the newest batch time of the totals. Lines that do not decode go to the
        new folder ``quarantine``.
        """
        stored = self.table.read()
        loaded = stored.where("loaded_file is not null")
        names = loaded.select(F.col("loaded_file").alias("file_name"))
        fresh = lines.join(names, "file_name", "left_anti")
        files = fresh.select("file_name").distinct()
        count = files.count()
        if count:
            rejected_export_lines(fresh).write.parquet(quarantine)
            totals = self.totals()
            stamp = totals.agg(F.max("time")).first()[0]
            delta = count_by(decode_export_lines(fresh, on_error="quarantine").select("state"), "state")
            merged = merge_add_counts(totals, delta.withColumn("time", F.lit(stamp).cast("string")), "state", time_rule="delta")
            empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in keyed_metric_schema("state")]
            new = files.select(*empty, F.col("file_name").alias("loaded_file"))
            self.table.write(merged.withColumn("loaded_file", F.lit(None).cast("string")).unionByName(loaded).unionByName(new))
        return count


def backfill_exports_into_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Add the per-state counts of the export files to the repaired state totals, and load the same
    files once more on top of the stored result."""
    root = new_job_dir(spark, "backfilled_totals")
    store = LoadedTotals(spark, f"{root}/totals")
    store.start_from(collapse_duplicate_totals(metric_table_scan(spark, tables, "state_totals"), "state"))
    lines = read_export_lines(spark, tables)
    for k in range(2):
        store.load(lines, f"{root}/quarantine_{k}")
    return store.totals()
