"""Jobs that read the feed as a stream, or write the replay-safe stores, and return
what they stored. Each run gets a fresh folder under the shared root, holding the
checkpoint and the outputs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.functions import batch_time as bt
from incidentflow.operators.ranking import count_by, top_n_per_group
from incidentflow.plans.feed import hourly_state_counts, incidents
from incidentflow.sinks.archive import read_archive, write_archive
from incidentflow.sinks.compaction import CompactedArchive
from incidentflow.sinks.metric_log import append_to_log, read_log
from incidentflow.sinks.totals import TotalsHistory
from incidentflow.sources.feed import decode_messages
from incidentflow.streaming import aggregations as agg
from incidentflow.streaming.fanout import FeedMetricsJob, run_to_end
from incidentflow.streaming.ingest import message_ingest_job
from incidentflow.streaming.sources import feed_stream
from incidentflow.workspace import new_job_dir

TOP_N = 10
BATCH_COL = "batch_end"


def run_metrics_job(spark: SparkSession, tables: str, mode: str, job: str, final_break: bool = True) -> FeedMetricsJob:
    parallelism = spark.sparkContext.defaultParallelism
    metrics_job = FeedMetricsJob(spark, new_job_dir(spark, job), mode=mode, partitions=parallelism, final_break=final_break)
    run_to_end(metrics_job.start(feed_stream(spark, tables)))
    return metrics_job


def calculate_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the feed into the archive, per-batch top-10 logs and the stolen-or-unknown log."""
    return run_metrics_job(spark, tables, "batch", "calculate_batch").stored_metrics()


def calculate_all(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the feed into the archive, exact running totals and the stolen-or-unknown log."""
    return run_metrics_job(spark, tables, "all", "calculate_all").stored_metrics()


def microbatch_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Per hourly batch, what the fan-out wrote to each of its outputs."""
    return run_metrics_job(spark, tables, "batch", "microbatch_fanout", final_break=False).batch_report()


def _decoded_feed_stream(spark: SparkSession, tables: str, keep=("message_id", "publish_time")) -> DataFrame:
    return decode_messages(feed_stream(spark, tables), on_error="quarantine", keep=tuple(keep))


def message_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return message_ingest_job(spark, new_job_dir(spark, "message_ingest")).run(feed_stream(spark, tables))


def tumbling_batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    counts = agg.windowed_counts(_decoded_feed_stream(spark, tables), "state", agg.HOUR)
    table = agg.UpdatedKeysTable(spark, new_job_dir(spark, "tumbling_counts"), ["window_start", "state"])
    return table.run(counts).select("window_start", "window_end", "state", "count")


def sliding_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    counts = agg.windowed_counts(_decoded_feed_stream(spark, tables), "state", "2 days", agg.DAY)
    table = agg.UpdatedKeysTable(spark, new_job_dir(spark, "sliding_counts"), ["window_start", "state"])
    return table.run(counts).select("window_start", "window_end", "state", "count")


def stolen_or_unknown_per_window(spark: SparkSession, tables: str) -> DataFrame:
    counts = agg.stolen_or_unknown_windows(_decoded_feed_stream(spark, tables))
    table = agg.UpdatedKeysTable(spark, new_job_dir(spark, "stolen_windows"), ["window_start", "state"])
    return table.run(counts).select("window_start", "state", "count")


def streaming_key_totals(spark: SparkSession, tables: str) -> DataFrame:
    counts = agg.key_totals(_decoded_feed_stream(spark, tables))
    return agg.UpdatedKeysTable(spark, new_job_dir(spark, "key_totals"), ["field", "key"]).run(counts)


def event_date_counts(spark: SparkSession, tables: str) -> DataFrame:
    counts = agg.event_date_counts(_decoded_feed_stream(spark, tables))
    return agg.UpdatedKeysTable(spark, new_job_dir(spark, "event_date_counts"), ["day", "state"]).run(counts)


def finalised_daily_counts(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Incidents per day of a message stream. A day is final once the feed is three days past it;
    records that come later are dropped."""
    daily = agg.finalised_daily_counts(decode_messages(messages, on_error="quarantine"))
    return agg.run_append(spark, daily, new_job_dir(spark, "finalised_daily_counts"))


def mass_casualty_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per incident with four or more people killed or injured."""
    alerts = agg.casualty_alerts(_decoded_feed_stream(spark, tables), least=4)
    return agg.run_append(spark, alerts, new_job_dir(spark, "casualty_alerts"))


def dedupe_redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    return agg.run_redelivery_free(spark, feed_stream(spark, tables), new_job_dir(spark, "redelivery_free"))


# Replay-safe stores written in batch ------------------------------------------------


def archive_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every decoded record by hourly batch, written twice as a replay would."""
    root = new_job_dir(spark, "archive")
    decoded = incidents(spark, tables)
    for _ in range(2):
        write_archive(decoded, root, batch_id=0)
    return read_archive(spark, root)


def archive_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Archived records per batch date and hour, read back from the partitioned archive."""
    root = new_job_dir(spark, "archive")
    write_archive(incidents(spark, tables), root, batch_id=0)
    return read_archive(spark, root).groupBy("batch_date", "batch_hour").agg(F.count(F.lit(1)).alias("rows"))


def compact_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the hourly archive's files into few per day, twice, and report what each day holds."""
    root = new_job_dir(spark, "compacted_archive")
    write_archive(incidents(spark, tables), f"{root}/archive", batch_id=0)
    archive = CompactedArchive(spark, f"{root}/archive", f"{root}/merged")
    for _ in range(2):
        archive.compact()
    return archive.report()


def _hourly_top_rows(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    decoded = incidents(spark, tables, keep=("publish_time",), fields=("state",)).withColumn(
        BATCH_COL, bt.batch_end_seconds(F.col("publish_time"))
    )
    top = top_n_per_group(count_by(decoded, BATCH_COL, "state"), BATCH_COL, "state", n)
    return top.select(
        "state",
        "count",
        bt.format_batch_time(F.col(BATCH_COL)).alias("time"),
    )


def append_batch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Each hourly batch's top-10 state rows appended to a log keyed by batch, twice."""
    path = f"{new_job_dir(spark, 'state_log')}/state_batch"
    rows = _hourly_top_rows(spark, tables)
    for _ in range(2):
        append_to_log(rows, path, "state")
    return read_log(spark, path, "state")


def upsert_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Fold every hourly batch's state counts into the history of running totals, twice as a
    replay would, and read back the totals after the last batch."""
    totals = TotalsHistory(spark, new_job_dir(spark, "state_totals"), "state")
    counts = hourly_state_counts(spark, tables)
    for _ in range(2):
        totals.fold(counts)
    return totals.current()
