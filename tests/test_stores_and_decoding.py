"""Cases that stores and the decoder must get right, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.operators.sketches import approx_distinct_by
from incidentflow.plans.feed import late_arrivals_by_hour
from incidentflow.plans.metrics import REPORT_LABELS, labelled_show_batch
from incidentflow.sinks.archive import TASK_RECORDS, write_archive
from incidentflow.sinks.metric_log import append_to_log, read_log
from incidentflow.sources.feed import decode_messages, rejected_messages


def _messages(spark, texts):
    return spark.createDataFrame([(k, bytearray(t.encode())) for k, t in enumerate(texts)], "message_id long, payload binary")


def test_only_one_whole_object_decodes(spark):
    texts = ['{"incident_id":1}', '{"incident_id":1}]', '{"incident_id":1}] , [1', '{"incident_id":1},{"incident_id":2}', "null", "[{}]", '{"incident_id":1', "{}"]
    df = _messages(spark, texts)
    decoded = decode_messages(df, "quarantine", keep=("message_id",), fields=("incident_id",)).collect()
    assert {r.message_id for r in decoded} == {0, 7}
    assert {r.message_id for r in rejected_messages(df).collect()} == {1, 2, 3, 4, 5, 6}


def test_repeated_keys_and_nested_numbers(spark):
    texts = ['{"incident_id":1,"incident_id":2,"extra":{"a":1,"a":2}}', '{"extra":{"n_guns_involved":7},"n_guns_involved":2.0}']
    rows = decode_messages(_messages(spark, texts), keep=("message_id",), fields=("incident_id", "n_guns_involved")).collect()
    assert sorted((r.message_id, r.incident_id, r.n_guns_involved) for r in rows) == [(0, 2, None), (1, None, "2.0")]


def test_log_is_keyed_by_batch(spark, tmp_path):
    def batch(hour, count):
        return spark.createDataFrame([("Ohio", count, f"2026-01-05 {hour}:00:00")], "state string, count long, time string")

    for rows in (batch("08", 1), batch("09", 2), batch("09", 3)):
        append_to_log(rows, str(tmp_path / "log"), "state")
    assert sorted((r.time[11:13], r["count"]) for r in read_log(spark, str(tmp_path / "log"), "state").collect()) == [("08", 1), ("09", 3)]


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("a", ""), ("a", "x"), ("a", "y"), ("a", None)], "state string, city string")
    assert approx_distinct_by(df, "state", "city", "n").first().n == 3


def test_a_large_hour_is_archived_by_several_tasks(spark, tmp_path):
    texts = [f'{{"incident_id":{k}}}' for k in range(200)]
    decoded = decode_messages(_messages(spark, texts).withColumn("publish_time", F.lit(dt.datetime(2026, 1, 5, 8, 30))))
    write_archive(decoded, str(tmp_path / "archive"), batch_id=0, largest_hour=4 * TASK_RECORDS)
    assert len(list((tmp_path / "archive").rglob("*.parquet"))) > 1


def test_late_arrivals(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    rows = sorted(
        (r.delivered_at, r.batch) for r in spark.read.parquet(f"{tables}/deliveries.parquet").select(
            F.unix_seconds("delivered_at").alias("delivered_at"), (F.floor(F.unix_seconds("publish_time") / 3600) * 3600 + 3600).alias("batch")
        ).collect()
    )
    expected, latest, pending = {}, 0, []
    for k, (at, batch) in enumerate(rows):
        if k and at != rows[k - 1][0]:
            latest, pending = max(latest, *pending), []
        pending.append(batch)
        n, late = expected.get(batch, (0, 0))
        expected[batch] = n + 1, late + (batch < latest)
    named = {dt.datetime.fromtimestamp(b, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"): v for b, v in expected.items()}
    assert {r.time: (r.deliveries, r.late) for r in late_arrivals_by_hour(spark, tables).collect()} == named


def test_batch_report_has_labels(spark, data_dir):
    rows = labelled_show_batch(spark, str(data_dir / "sf0.001")).collect()
    assert {r.label for r in rows} == set(REPORT_LABELS.values()) and len(rows) == 21
