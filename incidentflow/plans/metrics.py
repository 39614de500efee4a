"""Jobs over the stored metric tables: the per-batch top-10 logs, the per-batch
stolen-or-unknown log and the running totals.

The logs of mode ``batch`` keep only each batch's top 10, so sums over them are
lower bounds of the true totals; they are never recomputed from other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.operators.merge import collapse_duplicate_totals, merge_add_counts
from incidentflow.operators.ranking import sum_counts_by_key, sum_counts_total, top_n
from incidentflow.sources.tables import metric_table_scan

TOP_N = 10
KEYED_LOGS = (("state", "state_batch"), ("city_or_county", "city_or_county_batch"))
KEYED_TOTALS = (("state", "state_totals"), ("city_or_county", "city_or_county_totals"))

# Display labels of the console reports, each ending in a space.
REPORT_LABELS = {
    "state": "Top states: ",
    "city_or_county": "Top city or county: ",
    "gun_stolen": "The number of cases when the weapon was stolen or the status is unknown: ",
}


def scan_metric_table(spark: SparkSession, tables: str, name: str = "state_batch") -> DataFrame:
    return metric_table_scan(spark, tables, name)


def stolen_or_unknown_total(spark: SparkSession, tables: str) -> DataFrame:
    return sum_counts_total(metric_table_scan(spark, tables, "gun_stolen_batch"))


def summed_logs(spark: SparkSession, tables: str) -> DataFrame:
    parts = [
        sum_counts_by_key(metric_table_scan(spark, tables, table), key).select(
            F.lit(key).alias("metric"), F.col(key).alias("key"), "count"
        )
        for key, table in KEYED_LOGS
    ]
    return parts[0].unionByName(parts[1])


def _total_row(stolen_log: DataFrame, with_time: bool) -> DataFrame:
    total = sum_counts_total(stolen_log)
    cols = [F.lit("gun_stolen").alias("report"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("key"), "count"]
    if with_time:
        cols.append(F.lit(None).cast("string").alias("time"))
    return total.select(*cols)


def batch_report(state_log: DataFrame, city_log: DataFrame, stolen_log: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top states and cities by their summed per-batch top-N counts, and the total of
    the stolen-or-unknown log, from the three logs of mode ``batch``."""
    parts = []
    for (key, _), log in zip(KEYED_LOGS, (state_log, city_log)):
        ranked = top_n(sum_counts_by_key(log, key), key, n)
        parts.append(ranked.select(F.lit(key).alias("report"), "rank", F.col(key).alias("key"), "count"))
    out = parts[0].unionByName(parts[1]).unionByName(_total_row(stolen_log, with_time=False))
    return out.withColumn("rank", F.col("rank").cast("int"))


def totals_report(state_totals: DataFrame, city_totals: DataFrame, stolen_log: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top rows of the running totals as stored, and the total of the stolen-or-unknown log."""
    parts = []
    for (key, _), totals in zip(KEYED_TOTALS, (state_totals, city_totals)):
        ranked = top_n(totals, key, n, tiebreak="time")
        parts.append(ranked.select(F.lit(key).alias("report"), "rank", F.col(key).alias("key"), "count", "time"))
    out = parts[0].unionByName(parts[1]).unionByName(_total_row(stolen_log, with_time=True))
    return out.withColumn("rank", F.col("rank").cast("int"))


def show_batch(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The mode ``batch`` report over the stored logs in ``tables``."""
    logs = [metric_table_scan(spark, tables, table) for _, table in KEYED_LOGS]
    return batch_report(*logs, metric_table_scan(spark, tables, "gun_stolen_batch"), n=n)


def show_all(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """The mode ``all`` report over the stored running totals in ``tables``."""
    totals = [metric_table_scan(spark, tables, table) for _, table in KEYED_TOTALS]
    return totals_report(*totals, metric_table_scan(spark, tables, "gun_stolen_batch"), n=n)


def label_reports(reports: DataFrame) -> DataFrame:
    """Replace report names by their display labels."""
    mapping = F.create_map(*[F.lit(x) for kv in REPORT_LABELS.items() for x in kv])
    return reports.withColumn("report", F.coalesce(mapping[F.col("report")], F.col("report")))


def labelled_show_all(spark: SparkSession, tables: str) -> DataFrame:
    """The running-totals report with each section under its display label."""
    return label_reports(show_all(spark, tables))


def labelled_show_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The per-batch report with each section under its display label."""
    return label_reports(show_batch(spark, tables)).withColumnRenamed("report", "label")


def dedupe_replayed_metric_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct rows of each per-batch log: rows equal in every column are replays."""
    parts = [
        metric_table_scan(spark, tables, table)
        .distinct()
        .select(F.lit(key).alias("metric"), F.col(key).alias("key"), "count", "time")
        for key, table in KEYED_LOGS
    ]
    stolen = (
        metric_table_scan(spark, tables, "gun_stolen_batch")
        .distinct()
        .select(F.lit("gun_stolen").alias("metric"), F.lit(None).cast("string").alias("key"), "count", "time")
    )
    return parts[0].unionByName(parts[1]).unionByName(stolen)


def repair_totals_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    parts = [
        collapse_duplicate_totals(metric_table_scan(spark, tables, table), key).select(
            F.lit(key).alias("metric"), F.col(key).alias("key"), "count", "time"
        )
        for key, table in KEYED_TOTALS
    ]
    return parts[0].unionByName(parts[1])


def reconcile_totals_with_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Per state, the repaired running total against the summed top-10 log."""
    totals = collapse_duplicate_totals(metric_table_scan(spark, tables, "state_totals"), "state")
    logs = sum_counts_by_key(metric_table_scan(spark, tables, "state_batch"), "state")
    t = totals.select(F.col("state").alias("_ts"), F.col("count").alias("totals_count"))
    g = logs.select(F.col("state").alias("_ls"), F.col("count").alias("logs_count"))
    joined = t.join(g, t["_ts"].eqNullSafe(g["_ls"]), "full_outer")
    in_totals = F.col("totals_count").isNotNull()
    return joined.select(
        F.when(in_totals, F.col("_ts")).otherwise(F.col("_ls")).alias("state"),
        "totals_count",
        "logs_count",
        (F.col("totals_count") - F.col("logs_count")).alias("diff"),
    )


def merge_latest_batch_into_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the newest batch of the state log into the state running totals."""
    totals = metric_table_scan(spark, tables, "state_totals").distinct()
    log = metric_table_scan(spark, tables, "state_batch")
    latest = log.agg(F.max("time")).scalar()
    delta = log.where(F.col("time") == latest).distinct()
    return merge_add_counts(totals, delta, "state")
