"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from compare import assert_same_rows
from incidentflow.plans import feed, metrics, expected_sql, streams

TABLES = [
    "feed_messages",
    "state_batch",
    "city_or_county_batch",
    "gun_stolen_batch",
    "state_totals",
    "city_or_county_totals",
]

CASES = [
    (feed.batch_dates, expected_sql.BATCH_DATE_SQL),
    (feed.batch_hours, expected_sql.BATCH_HOUR_SQL),
    (feed.batch_times, expected_sql.BATCH_TIME_SQL),
    (metrics.scan_metric_table, expected_sql.STATE_LOG_SQL),
    (metrics.summed_logs, expected_sql.SUMMED_LOG_COUNTS_SQL),
    (metrics.stolen_or_unknown_total, expected_sql.STOLEN_OR_UNKNOWN_TOTAL_SQL),
    (metrics.show_batch, expected_sql.SHOW_BATCH_SQL),
    (metrics.show_all, expected_sql.SHOW_ALL_SQL),
    (metrics.dedupe_replayed_metric_rows, expected_sql.DISTINCT_LOG_ROWS_SQL),
    (metrics.repair_totals_duplicates, expected_sql.REPAIRED_TOTALS_SQL),
    (metrics.reconcile_totals_with_logs, expected_sql.TOTALS_VS_LOGS_SQL),
    (metrics.merge_latest_batch_into_totals, expected_sql.MERGED_LATEST_BATCH_SQL),
    (streams.dedupe_redelivered_messages, expected_sql.DISTINCT_MESSAGES_SQL),
]


def _duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    got = job(spark, tables).collect()
    expected = _duck(tables).execute(sql).fetchall()
    assert_same_rows(got, expected, job.__name__)
