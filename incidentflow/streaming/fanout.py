"""The incident metrics job: one stream, four outputs per micro-batch.

For every micro-batch the job decodes the payloads once and then writes, in order:

1. undecodable messages to the quarantine;
2. every decoded record to the archive, partitioned by batch date and hour;
3. per hourly batch and key, the record counts, added to those of earlier micro-batches;
4. mode ``batch``: the top-N states and cities of every day it touched, from these
   counts, so that late rows land in their own batch; mode ``all``: the state and city
   running totals;
5. the per-hourly-batch count of incidents with a stolen or unknown gun, 0 where all
   messages of the batch were rejected.

Hourly batches are the publish-time intervals ``[T - 3600 s, T)``; ``T`` is the
batch time. Every write is keyed by the micro-batch id or by ``T`` and replaces
what a previous attempt wrote, and the checkpoint sits beside the outputs, so the
job can be stopped at any point and restarted without losing or repeating a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incidentflow.functions import batch_time as bt
from incidentflow.functions.status import counts_as_stolen_or_unknown
from incidentflow.operators.partitioning import dealt
from incidentflow.operators.ranking import top_n_per_group
from incidentflow.sinks.archive import read_archive, write_archive
from incidentflow.sinks.hourly_counts import BATCH_COL, HourlyCounts
from incidentflow.sinks.metric_log import LOG_PARTITION, read_log_days, replace_log_days
from incidentflow.sinks.paths import path_exists
from incidentflow.sinks.store import INGEST_COL, read_or_empty, with_ingest, write_for_batch
from incidentflow.sinks.totals import TotalsStore
from incidentflow.schema import INCIDENT_FIELDS
from incidentflow.sources.feed import REASON_COL, with_decoded_payload

MODES = ("batch", "all")
KEYS = ("state", "city_or_county")
TOP_N = 10

RESULT_COLUMNS = ["metric", "key", "count", "time"]


class FeedMetricsJob:
    """Archive, per-batch logs or running totals, and the stolen-or-unknown log.

    ``root`` holds the checkpoint and every output. ``on_step(batch_id, step)`` is
    called after each completed write, for progress reporting. With ``partitions``,
    each micro-batch is dealt out over that many before the CPU-heavy decode, which
    helps where a topic or file comes in few splits. ``final_break`` lets a line break end
    a gun status.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mode: str = "batch",
        top_n: int = TOP_N,
        nan_mode: str = "token",
        on_step: Callable[[int, str], None] | None = None,
        partitions: int | None = None,
        final_break: bool = True,
    ):
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode
        self.top_n = top_n
        self.nan_mode = nan_mode
        self.on_step = on_step
        self.partitions = partitions
        self.final_break = final_break
        self.checkpoint = f"{self.root}/checkpoint"
        self.archive = f"{self.root}/archive"
        self.quarantine = f"{self.root}/quarantine"
        self.counts = HourlyCounts(spark, f"{self.root}/counts")
        self.logs = {k: f"{self.root}/{k}_batch" for k in KEYS}
        self.stolen_log = f"{self.root}/gun_stolen_batch"
        self.totals = {k: TotalsStore(spark, f"{self.root}/{k}_totals", k) for k in KEYS}

    # Lifecycle -----------------------------------------------------------------

    def prepare(self) -> None:
        """Refuse to start over outputs whose checkpoint is gone; create empty totals."""
        has_checkpoint = path_exists(self.spark, f"{self.checkpoint}/offsets")
        outputs = [self.archive, self.counts.path, self.stolen_log, *self.logs.values()]
        if not has_checkpoint and any(path_exists(self.spark, p) for p in outputs):
            raise RuntimeError(
                f"outputs exist under {self.root} without their checkpoint; "
                "restarting would reuse batch ids and overwrite them"
            )
        if self.mode == "all":
            for store in self.totals.values():
                store.init()

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        """Run the job over a streaming DataFrame of feed messages."""
        self.prepare()
        writer = messages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        if name:
            writer = writer.queryName(name)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _step(self, batch_id: int, step: str) -> None:
        if self.on_step is not None:
            self.on_step(batch_id, step)

    # One micro-batch ---------------------------------------------------------------

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        messages = dealt(messages, self.partitions)
        decoded_all = with_decoded_payload(messages, nan_mode=self.nan_mode)
        # Cache what the four outputs read: the decoded fields, and the raw payload
        # only of rejected messages (the quarantine keeps them as received).
        staged = decoded_all.select(
            "message_id",
            "publish_time",
            "producer",
            F.when(F.col(REASON_COL).isNotNull(), F.col("payload")).alias("payload"),
            REASON_COL,
            *INCIDENT_FIELDS,
            bt.batch_end_seconds(F.col("publish_time")).alias(BATCH_COL),
        ).persist()
        try:
            rejected = staged.where(F.col(REASON_COL).isNotNull()).select(
                "message_id", "publish_time", "producer", "payload", F.col(REASON_COL).alias("reason")
            )
            write_for_batch(rejected, self.quarantine, batch_id)
            self._step(batch_id, "quarantine")

            decoded = staged.where(F.col(REASON_COL).isNull())
            # The hours themselves, rejected messages included; few, whatever their messages.
            hours = staged.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("n")).withColumn(LOG_PARTITION, bt.format_batch_date(F.col(BATCH_COL)))
            days = hours.groupBy(LOG_PARTITION).agg(F.max("n").alias("n")).collect()
            write_archive(decoded, self.archive, batch_id, largest_hour=max((day.n for day in days), default=0))
            self._step(batch_id, "archive")

            touched = [day[LOG_PARTITION] for day in days]
            self.counts.add(self._counts(staged), batch_id, touched)
            self._step(batch_id, "counts")

            if self.mode == "batch":
                self._write_top_logs(batch_id, touched)
            else:
                self._fold_totals(batch_id, decoded)
            self._write_stolen_log(batch_id, touched)
        finally:
            staged.unpersist()

    def _counts(self, staged: DataFrame) -> DataFrame:
        decoded = staged.where(F.col(REASON_COL).isNull())
        parts = [
            decoded.groupBy(BATCH_COL, F.col(k).alias("key")).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(k).alias("metric"), "key", BATCH_COL, "count")
            for k in KEYS
        ]
        hit = F.col(REASON_COL).isNull() & counts_as_stolen_or_unknown(F.col("incident_id"), F.col("gun_stolen"), self.final_break)
        stolen = staged.groupBy(BATCH_COL).agg(F.count(F.when(hit, 1)).alias("count")).select(
            F.lit("gun_stolen").alias("metric"), F.lit(None).cast("string").alias("key"), BATCH_COL, "count"
        )
        return parts[0].unionByName(parts[1]).unionByName(stolen)

    def _write_top_logs(self, batch_id: int, touched: list[str]) -> None:
        counts = self.counts.current(touched).where(F.col("metric").isin(*KEYS))
        top = top_n_per_group(counts, ["metric", BATCH_COL], "key", self.top_n)
        for k in KEYS:
            replace_log_days(self._log_rows(top.where(F.col("metric") == k).withColumnRenamed("key", k), k), self.logs[k])
            self._step(batch_id, k)

    @staticmethod
    def _log_rows(counts: DataFrame, *keys: str) -> DataFrame:
        end = F.col(BATCH_COL)
        return counts.select(*keys, "count", bt.format_batch_time(end).alias("time"), bt.format_batch_date(end).alias(LOG_PARTITION))

    def _fold_totals(self, batch_id: int, decoded: DataFrame) -> None:
        for k in KEYS:
            delta = decoded.groupBy(k).agg(
                F.count(F.lit(1)).alias("count"), bt.format_batch_time(F.max(BATCH_COL)).alias("time")
            )
            self.totals[k].apply(batch_id, delta, time_rule="latest")
            self._step(batch_id, k)

    def _write_stolen_log(self, batch_id: int, touched: list[str]) -> None:
        counts = self.counts.current(touched).where(F.col("metric") == "gun_stolen")
        replace_log_days(self._log_rows(counts), self.stolen_log)
        self._step(batch_id, "gun_stolen")

    # Reading the outputs -------------------------------------------------------------

    def stored_metrics(self) -> DataFrame:
        """Stored results as ``(metric, key, count, time)``: the top-N logs (mode
        ``batch``) or the running totals (mode ``all``), and the stolen-or-unknown log."""
        parts = []
        for k in KEYS:
            table = read_log_days(self.spark, self.logs[k], k) if self.mode == "batch" else self.totals[k].current()
            parts.append(table.select(F.lit(k).alias("metric"), F.col(k).alias("key"), "count", "time"))
        stolen = read_log_days(self.spark, self.stolen_log, None).select(
            F.lit("gun_stolen").alias("metric"), F.lit(None).cast("string").alias("key"), "count", "time"
        )
        return parts[0].unionByName(parts[1]).unionByName(stolen)

    def reports(self) -> DataFrame:
        """The console reports over this job's own stores: summed top-N logs in mode
        ``batch``, running totals in mode ``all``, each with the stolen-or-unknown total."""
        from incidentflow.plans.metrics import batch_report, totals_report

        stolen = read_log_days(self.spark, self.stolen_log, None)
        if self.mode == "batch":
            return batch_report(*[read_log_days(self.spark, self.logs[k], k) for k in KEYS], stolen)
        return totals_report(*[self.totals[k].current() for k in KEYS], stolen)

    def archived(self) -> DataFrame:
        return read_archive(self.spark, self.archive)

    def quarantined(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("message_id", T.LongType()),
                T.StructField("publish_time", T.TimestampType()),
                T.StructField("producer", T.StringType()),
                T.StructField("payload", T.BinaryType()),
                T.StructField("reason", T.StringType()),
            ]
        )
        return read_or_empty(self.spark, self.quarantine, with_ingest(schema)).drop(INGEST_COL)

    def batch_report(self) -> DataFrame:
        """Per hourly batch with decoded records, what the stores hold of it: archived records,
        distinct states and cities, top-N log rows and the stolen-or-unknown count."""
        time = bt.format_batch_time(F.col(BATCH_COL)).alias("time")
        keys = self.counts.current().where(F.col("metric").isin(*KEYS)).select(time, F.col("metric").alias("what"), F.lit(1).alias("n"))
        parts = [self.archived().select(F.col("batch_time").alias("time"), F.lit("archived").alias("what"), F.lit(1).alias("n")), keys]
        parts += [read_log_days(self.spark, self.logs[k], k).select("time", F.lit(f"{k}_rows").alias("what"), F.lit(1).alias("n")) for k in KEYS]
        parts.append(read_log_days(self.spark, self.stolen_log, None).select("time", F.lit("gun_stolen").alias("what"), F.col("count").alias("n")))

        def total(what: str, kind: str = "long"):
            return F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).cast(kind)

        report = reduce(DataFrame.unionByName, parts).groupBy("time").agg(
            total("archived").alias("archived"),
            total("state").alias("states"),
            total("city_or_county").alias("cities"),
            total("state_rows", "int").alias("state_rows"),
            total("city_or_county_rows", "int").alias("city_rows"),
            total("gun_stolen").alias("gun_stolen"),
        )
        return report.where("archived > 0")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
        finished = True
    else:
        finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error
