"""Streaming and store jobs over the odd tables against brute-force Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute_jobs as B
from brute_decode import FIELDS
from compare import assert_same_rows
from incidentflow.plans import exports, streams


@pytest.fixture(scope="module")
def case(odd):
    raw = B.load_feed(odd)
    return odd, raw, B.decoded_rows(raw)


def _hour_start(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _date_text(epoch):
    return B.fmt_time(epoch)[:10]


def test_windowed_counts(spark, case):
    tables, _, dec = case
    tumbling = Counter((_hour_start(r["publish_time"]), r["state"]) for r in dec)
    expected = [(s, s + dt.timedelta(hours=1), k, c) for (s, k), c in tumbling.items()]
    assert_same_rows(streams.tumbling_batch_counts(spark, tables).collect(), expected, "tumbling")
    sliding = Counter()
    for r in dec:
        day = r["publish_time"].replace(hour=0, minute=0, second=0, microsecond=0)
        for start in (day - dt.timedelta(days=1), day):
            sliding[(start, r["state"])] += 1
    expected = [(s, s + dt.timedelta(days=2), k, c) for (s, k), c in sliding.items()]
    assert_same_rows(streams.sliding_window_counts(spark, tables).collect(), expected, "sliding")
    stolen = Counter((_hour_start(r["publish_time"]), r["state"]) for r in dec if B.matches(r))
    assert_same_rows(streams.stolen_or_unknown_per_window(spark, tables).collect(), [(s, k, c) for (s, k), c in stolen.items()])


def test_stateful_totals(spark, case):
    tables, _, dec = case
    totals = Counter(("state", r["state"]) for r in dec) + Counter(("city_or_county", r["city_or_county"]) for r in dec)
    assert_same_rows(streams.streaming_key_totals(spark, tables).collect(), [(f, k, c) for (f, k), c in totals.items()])
    days = Counter((B.parse_day(r["date"]), r["state"]) for r in dec if B.parse_day(r["date"]) is not None)
    assert_same_rows(streams.event_date_counts(spark, tables).collect(), [(d, k, c) for (d, k), c in days.items()])


def test_message_ingest(spark, case):
    tables, _, dec = case
    expected = [(r["message_id"], r["publish_time"], *[r[f] for f in FIELDS]) for r in dec]
    assert_same_rows(streams.message_stream_ingest(spark, tables).collect(), expected)


def test_archive_and_logs(spark, case):
    tables, _, dec = case
    archived = []
    for r in dec:
        t = B.fmt_time(B.batch_end(r["publish_time"]))
        archived.append((*[r[f] for f in FIELDS], t[:10], t[11:13], t))
    assert_same_rows(streams.archive_batches(spark, tables).collect(), archived, "archive")
    hours = Counter((a[-3], a[-2]) for a in archived)
    assert_same_rows(streams.archive_hourly_counts(spark, tables).collect(), [(d, h, c) for (d, h), c in hours.items()])
    top = [(k, c, t) for t, _, k, c in B.top_per_batch(dec, "state")]
    assert_same_rows(streams.append_batch_metrics(spark, tables).collect(), top, "append")
    last, count = {}, Counter()
    for r in dec:
        count[r["state"]] += 1
        last[r["state"]] = max(last.get(r["state"], 0), B.batch_end(r["publish_time"]))
    assert_same_rows(
        streams.upsert_running_totals(spark, tables).collect(), [(k, count[k], B.fmt_time(last[k])) for k in count]
    )


def _stolen_log(raw, dec):
    per = Counter({B.batch_end(r["publish_time"]): 0 for r in raw})
    for r in dec:
        per[B.batch_end(r["publish_time"])] += B.matches(r)
    return [("gun_stolen", None, c, B.fmt_time(t)) for t, c in per.items()]


def test_calculate_batch_and_fanout(spark, case):
    tables, raw, dec = case
    expected = [(k, key, c, t) for k in ("state", "city_or_county") for t, _, key, c in B.top_per_batch(dec, k)]
    assert_same_rows(streams.calculate_batch(spark, tables).collect(), expected + _stolen_log(raw, dec), "calculate_batch")
    per = defaultdict(lambda: [0, set(), set(), 0])
    for r in dec:
        p = per[B.batch_end(r["publish_time"])]
        p[0] += 1
        p[1].add(r["state"])
        p[2].add(r["city_or_county"])
        p[3] += B.matches(r)
    report = [(B.fmt_time(t), a, len(s), len(c), min(10, len(s)), min(10, len(c)), g) for t, (a, s, c, g) in per.items()]
    assert_same_rows(streams.microbatch_fanout(spark, tables).collect(), report, "fanout")


def test_calculate_all(spark, case):
    tables, raw, dec = case
    expected = []
    for k in ("state", "city_or_county"):
        count, last = Counter(), {}
        for r in dec:
            count[r[k]] += 1
            last[r[k]] = max(last.get(r[k], 0), B.batch_end(r["publish_time"]))
        expected += [(k, key, count[key], B.fmt_time(last[key])) for key in count]
    assert_same_rows(streams.calculate_all(spark, tables).collect(), expected + _stolen_log(raw, dec), "calculate_all")


def test_backfill_into_totals(spark, case):
    tables, _, _ = case
    import pyarrow.parquet as pq

    stored = pq.read_table(f"{tables}/state_totals.parquet").to_pylist()
    best = {}
    for r in stored:
        if r["state"] not in best or (r["count"], r["time"]) > (best[r["state"]]["count"], best[r["state"]]["time"]):
            best[r["state"]] = r
    stamp = max(r["time"] for r in best.values())
    delta = Counter(r["state"] for r in B.export_lines(tables))
    expected = [(k, r["count"] + delta.get(k, 0), stamp if k in delta else r["time"]) for k, r in best.items()]
    expected += [(k, c, stamp) for k, c in delta.items() if k not in best]
    assert_same_rows(exports.backfill_exports_into_totals(spark, tables).collect(), expected)
