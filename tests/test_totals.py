"""Totals that grow batch by batch or load by load, stopped and repeated. All rows are made up for
the tests."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from incidentflow.plans.exports import LoadedTotals
from incidentflow.sinks.hourly_counts import HourlyCounts
from incidentflow.sinks.metric_log import append_to_log, read_log
from incidentflow.sinks.totals import TotalsHistory, TotalsStore
from incidentflow.sinks.versions import VersionedTable

TOTALS = "state string, count long, time string"


def test_history_has_the_totals_after_every_batch(spark, tmp_path):
    counts = [("Ohio", 2, "08"), (None, 1, "08"), ("Ohio", 3, "09"), ("Utah", 1, "10"), (None, 4, "11")]
    history = TotalsHistory(spark, str(tmp_path / "totals"), "state")
    for through in ("09", "09", "11", "11"):
        history.fold(spark.createDataFrame([x for x in counts if x[2] <= through], TOTALS))
    assert len(history.loads.versions()) == 2
    assert_same_rows(history.current().collect(), [("Ohio", 5, "09"), ("Utah", 1, "10"), (None, 5, "11")])
    assert_same_rows(history.snapshot("08").collect(), [("Ohio", 2, "08"), (None, 1, "08")])
    assert_same_rows(history.snapshot("10").collect(), [("Ohio", 5, "09"), ("Utah", 1, "10"), (None, 1, "08")])


def test_streams_keep_two_sets_of_totals_and_counts(spark, tmp_path):
    totals, counts = TotalsStore(spark, str(tmp_path / "totals"), "state"), HourlyCounts(spark, str(tmp_path / "counts"))
    totals.init()
    hour = 1_767_600_000
    files = set()
    for batch in [0, 1, 1, 2, 3, 3, 4, 5, 6]:  # some are replayed
        totals.apply(batch, spark.createDataFrame([("Ohio", 1, f"{batch:02d}")], TOTALS))
        counts.add(spark.createDataFrame([("state", "Ohio", hour, 1)], "metric string, key string, batch_end long, count long"), batch, ["2026-01-05"])
        if batch > 1:
            files.add(len([x for x in tmp_path.rglob("*") if x.is_dir()]))
    assert totals.current().collect() == [("Ohio", 7, "06")]
    assert counts.current().collect() == [("state", "Ohio", hour, 7)]
    assert len(files) == 1


def test_unfinished_writes_do_not_count(spark, tmp_path):
    path = str(tmp_path / "log")
    append_to_log(spark.createDataFrame([("Ohio", 1, "08"), ("Utah", 1, "09")], TOTALS), path, "state")
    with pytest.raises(Exception, match="stopped"):
        stopped = F.when(F.col("state") == "Iowa", F.raise_error(F.lit("stopped")).cast("long")).otherwise(5)
        rows = spark.createDataFrame([("Ohio", 5, "08"), ("Iowa", 5, "08")], TOTALS).repartition(2, "state")
        append_to_log(rows.withColumn("count", stopped), path, "state")
    assert_same_rows(read_log(spark, path, "state").collect(), [("Ohio", 1, "08"), ("Utah", 1, "09")])
    append_to_log(spark.createDataFrame([("Iowa", 5, "08")], TOTALS), path, "state")
    assert_same_rows(read_log(spark, path, "state").collect(), [("Iowa", 5, "08"), ("Utah", 1, "09")])


def test_files_are_added_to_totals_once(spark, tmp_path, monkeypatch):
    def lines(*names):
        rows = [(name, k, f'{{"state":"{state}"}}') for name in names for k, state in enumerate(["Ohio", "Ohio", "Iowa"])]
        return spark.createDataFrame(rows, "file_name string, line_no int, line string")

    store = LoadedTotals(spark, str(tmp_path / "totals"))
    store.start_from(spark.createDataFrame([("Ohio", 10, "t1"), ("Utah", 1, "t2")], TOTALS))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(lines("a"), str(tmp_path / "q0"))
    assert [store.load(lines(*names), str(tmp_path / f"q{k}")) for k, names in enumerate(["a", "a", "ab", "ab"], 1)] == [1, 0, 1, 0]
    assert_same_rows(store.totals().collect(), [("Ohio", 14, "t2"), ("Utah", 1, "t2"), ("Iowa", 2, "t2")])
