"""Export files read as a stream: line numbers, names and restarts. All lines are made up for the
tests."""

from incidentflow.plans.streams import agg


def lines(start, n):
    return [f'{{"incident_id":{start + k},"n_killed":{k % 7}}}' for k in range(n)]


def test_an_incident_is_alerted_once_whatever_comes_later(spark, tmp_path):
    schema = "incident_id int, message_id long, n_killed int, n_injured int"
    files = [[(1, 10, 4, 0), (2, 11, 1, None)], [(1, 12, 5, 1), (2, 13, 2, 2), (None, 14, 9, 9)], [(1, 10, 4, 0), (2, 15, 0, 0), (3, 16, None, 4)], [(3, 17, 1, 9), (4, 18, 2**31 - 1, 1)]]
    seen = []
    for rows in files:  # the job is started anew for each
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        seen.append(sorted(r.message_id for r in agg.run_append(spark, agg.casualty_alerts(stream), str(tmp_path / "job")).collect()))
    assert seen == [[10], [10, 13], [10, 13, 16], [10, 13, 16, 18]]
