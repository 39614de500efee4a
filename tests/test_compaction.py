"""Merging archive files: every record stays readable once, wherever a run stops. All records are
made up for the tests."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from incidentflow.schema import INCIDENT_FIELD_TYPES
from incidentflow.sinks.archive import read_archive, write_archive
from incidentflow.sinks.compaction import COLUMNS, CompactedArchive


def incidents(spark, day, ids):
    rows = [(k, f"{day} {k % 24:02d}:10:00") for k in ids]
    table = spark.createDataFrame(rows, "incident_id int, at string").withColumn("publish_time", F.to_timestamp("at"))
    fields = [F.col(f) if f == "incident_id" else F.lit(None).cast(kind).alias(f) for f, kind in INCIDENT_FIELD_TYPES]
    return table.select(*fields, "publish_time")


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    first = incidents(spark, "2024-01-01", [*range(100), 7, 7]).unionByName(incidents(spark, "2024-01-02", range(30)))
    write_archive(first, path, batch_id=0)
    return CompactedArchive(spark, path, str(tmp_path / "merged"), file_records=20)


def contents(archive):
    return archive.read().select(COLUMNS).collect()


def test_few_full_files_hold_the_same_records(spark, archive):
    before = read_archive(spark, archive.archive).select(COLUMNS).collect()
    assert archive.compact() == 3  # the last hour of a day ends on the next
    assert_same_rows(contents(archive), before)
    days = Counter(row.batch_date for row in before)
    report = {row.batch_date: (row.records, row.files) for row in archive.report().collect()}
    assert report == {day: (n, math.ceil(n / 20)) for day, n in days.items()}
    assert archive.compact() == 0
    assert archive.manifest.versions() == [0]
    hour = archive.read().where("batch_date = '2024-01-01' and batch_hour = '08'")
    assert hour.count() == sum(row.batch_date == "2024-01-01" and row.batch_hour == "08" for row in before)


def test_later_records_join_their_day(spark, archive):
    archive.compact()
    write_archive(incidents(spark, "2024-01-01", range(200, 205)), archive.archive, batch_id=1)
    before = read_archive(spark, archive.archive).select(COLUMNS).collect()
    assert_same_rows(contents(archive), before)
    assert archive.compact() == 1
    assert_same_rows(contents(archive), before)
    report = {row.batch_date: (row.records, row.files) for row in archive.report().collect()}
    assert all(files == math.ceil(n / 20) for n, files in report.values())


@pytest.mark.parametrize("step", ["_summary", "_write_days"])
def test_a_stopped_run_changes_nothing(spark, archive, monkeypatch, step):
    before = contents(archive)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(CompactedArchive, step, stop)
        with pytest.raises(KeyboardInterrupt):
            archive.compact()
    assert_same_rows(contents(archive), before)
    assert archive.compact() == 3
    assert_same_rows(contents(archive), before)


def test_lost_records_are_noticed(archive, monkeypatch):
    before = contents(archive)
    whole = CompactedArchive._write_days
    monkeypatch.setattr(CompactedArchive, "_write_days", lambda self, rows, path: whole(self, rows.where("incident_id <> 7 or incident_id is null"), path))
    with pytest.raises(RuntimeError, match="differ from the archive"):
        archive.compact()
    assert_same_rows(contents(archive), before)
