"""Physical plans: pruning, top-N operators and no Python in the decode path."""

import datetime as dt

from pyspark.sql import functions as F

from incidentflow.plans import feed
from incidentflow.schema import typed_incident_schema
from incidentflow.sinks.archive import read_archive, write_archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_the_payload(spark, sf001):
    plan = _plan(feed.state_counts(spark, sf001))
    assert "ReadSchema: struct<payload:binary>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_leaderboard_decodes_the_feed_once(spark, sf001):
    plan = _plan(feed.leaderboard(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_per_batch_top_n_is_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(feed.top_states_per_batch(spark, sf001))


def test_archive_filter_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "archive")
    rows = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)) for i, (d, h) in enumerate([(1, 3), (1, 7), (2, 7)])],
        "incident_id int, publish_time timestamp",
    )
    fields = typed_incident_schema().fields
    decoded = rows.select(
        *[F.col(f.name) if f.name == "incident_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
        "publish_time",
    )
    write_archive(decoded, root, 0)
    picked = read_archive(spark, root).where((F.col("batch_date") == "2024-01-01") & (F.col("batch_hour") == "08"))
    assert [r.incident_id for r in picked.collect()] == [1]
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(batch_date" in plan and "batch_hour" in plan.split("PartitionFilters")[1]
