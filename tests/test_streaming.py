"""The metrics job over a small hand-made stream of four files (one of them empty),
with N = 2 so that truncation shows. All records are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from incidentflow.operators.merge import merge_add_counts
from incidentflow.schema import FEED_SCHEMA, INCIDENT_FIELDS
from incidentflow.sinks.archive import write_archive
from incidentflow.streaming.fanout import FeedMetricsJob

# (file, publish time, incident_id, state, city_or_county, gun_stolen)
GOLDEN = [
    (0, "2024-01-01 07:10:00", 1, "Ohio", "Springfield", "0::Stolen"),
    (0, "2024-01-01 07:10:00", 2, "Ohio", "Dayton", "0::Not-stolen"),
    (0, "2024-01-01 07:10:00", 3, "Texas", "Austin", "0::Not-stolen||1::Unknown"),
    (0, "2024-01-01 07:10:00", 4, "Texas", "Austin", None),
    (0, "2024-01-01 07:10:00", 5, "Utah", "Provo", "0::Stolen||1::Stolen"),
    (2, "2024-01-01 09:05:00", 6, "Illinois", "Springfield", "0:Stolen|1:Unknown"),
    (2, "2024-01-01 09:05:00", None, "Illinois", "Springfield", "0::Unknown"),
    (2, "2024-01-01 09:05:00", 8, "Utah", "Provo", "0::Unknown"),
    (2, "2024-01-01 09:05:00", 9, "Iowa", "Ames", "0::stolen"),
    (3, "2024-01-01 10:30:00", 10, "Utah", "Provo", "0::Not-stolen"),
    (3, "2024-01-01 10:30:00", 10, "Utah", "Provo", "0::Not-stolen"),
    (3, "2024-01-01 10:30:00", 11, "Utah", "Ogden", "0::Stolen"),
]


def _payload(incident_id, state, city, gun):
    record = {f: None for f in INCIDENT_FIELDS}
    record.update(incident_id=incident_id, state=state, city_or_county=city, gun_stolen=gun)
    return json.dumps(record).replace(": null", ": NaN").encode()


@pytest.fixture(scope="module")
def golden_feed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden_feed")
    for part in range(4):
        rows = [
            (100 + i, dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc), st, "test", _payload(iid, st, city, gun))
            for i, (f, ts, iid, st, city, gun) in enumerate(GOLDEN)
            if f == part
        ]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(str(folder / f"batch={part}"))
    return str(folder)


T8, T10, T11 = "2024-01-01 08:00:00", "2024-01-01 10:00:00", "2024-01-01 11:00:00"


def test_refuses_outputs_without_checkpoint(spark, tmp_path):
    root = str(tmp_path / "orphan")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))], "incident_id int, publish_time timestamp")
    decoded = rows.select(*[F.lit(None).alias(f) if f != "incident_id" else F.col(f) for f in INCIDENT_FIELDS], "publish_time")
    write_archive(decoded, f"{root}/archive", 0)
    with pytest.raises(RuntimeError, match="without their checkpoint"):
        FeedMetricsJob(spark, root).prepare()


def test_unknown_mode_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        FeedMetricsJob(spark, str(tmp_path), mode="sometimes")


def test_merge_matches_null_keys(spark):
    schema = "k string, count long, time string"
    totals = spark.createDataFrame([("A", 5, "t0"), ("B", 2, "t0"), (None, 1, "t0")], schema)
    delta = spark.createDataFrame([("A", 3, "t1"), ("C", 1, "t1"), (None, 4, "t1")], schema)
    got = merge_add_counts(totals, delta, "k").collect()
    assert_same_rows(got, [("A", 8, "t1"), ("B", 2, "t0"), ("C", 1, "t1"), (None, 5, "t1")])
