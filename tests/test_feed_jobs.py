"""Feed jobs against brute-force Python versions over whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute_jobs as B
from brute_decode import FIELDS
from compare import assert_same_rows
from incidentflow.plans import exports, feed


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    raw = B.load_feed(tables)
    return tables, raw, B.decoded_rows(raw)


def test_decode_utf8_and_scrubs(spark, case):
    tables, raw, _ = case
    texts = {m["message_id"]: m["payload"].decode("utf-8", "replace") for m in raw}
    assert_same_rows(feed.decode_utf8_text(spark, tables).collect(), [(m["message_id"], texts[m["message_id"]]) for m in raw])
    assert_same_rows(
        feed.nan_token_scrubbed(spark, tables).collect(),
        [(m["message_id"], B.scrub_token(texts[m["message_id"]])) for m in raw],
    )
    assert_same_rows(
        feed.nan_literal_scrubbed(spark, tables).collect(),
        [(m["message_id"], texts[m["message_id"]].replace("NaN", "null")) for m in raw],
    )


def test_parse_and_quarantine(spark, case):
    tables, raw, dec = case
    expected = [(r["message_id"], r["publish_time"], *[r[f] for f in FIELDS]) for r in dec]
    assert_same_rows(feed.parsed_incidents(spark, tables).collect(), expected, "parse")
    decoded_ids = Counter(r["message_id"] for r in dec)
    rejected = [m for m in raw if B.decode_payload(m["payload"]) is None]
    got = feed.quarantined_payloads(spark, tables).select("message_id", "publish_time", "producer", "payload").collect()
    assert_same_rows(got, [(m["message_id"], m["publish_time"], m["producer"], m["payload"]) for m in rejected])
    assert sum(decoded_ids.values()) + len(rejected) == len(raw)


def test_decode_failure_summary(spark, case):
    tables, raw, _ = case
    agg = defaultdict(lambda: [0, 0, 0])
    for m in raw:
        a = agg[m["producer"]]
        a[0] += 1
        a[1] += B.decode_payload(m["payload"]) is None
        try:
            m["payload"].decode("utf-8")
        except UnicodeDecodeError:
            a[2] += 1
    assert_same_rows(feed.decode_failures_by_producer(spark, tables).collect(), [(p, *v) for p, v in agg.items()])


def test_counts_and_rankings(spark, case):
    tables, _, dec = case
    states = Counter(r["state"] for r in dec)
    cities = Counter(r["city_or_county"] for r in dec)
    assert_same_rows(feed.state_counts(spark, tables).collect(), states.items())
    assert_same_rows(feed.city_counts(spark, tables).collect(), cities.items())
    board = [("state", *x) for x in B.ranked(states, 10)] + [("city_or_county", *x) for x in B.ranked(cities, 10)]
    assert_same_rows(feed.leaderboard(spark, tables).collect(), board)
    assert_same_rows(feed.top_states_per_batch(spark, tables).collect(), B.top_per_batch(dec, "state"))
    stamped = [(k, c, B.fmt_time(t)) for t, cnt in B.per_batch_counts(dec, "state").items() for k, c in cnt.items()]
    assert_same_rows(feed.hourly_state_counts(spark, tables).collect(), stamped)
    pairs = defaultdict(Counter)
    for r in dec:
        pairs[r["state"]][r["city_or_county"]] += 1
    top5 = [(s, rank, k, c) for s, cnt in pairs.items() for rank, k, c in B.ranked(cnt, 5)]
    assert_same_rows(feed.top_cities_per_state(spark, tables).collect(), top5)
    truncated = Counter()
    for _, rank, k, c in B.top_per_batch(dec, "state"):
        truncated[k] += c
    gap = [(k, n, truncated[k], n - truncated[k]) for k, n in states.items()]
    assert_same_rows(feed.batch_vs_all_gap(spark, tables).collect(), gap)


def test_status_jobs(spark, case):
    tables, _, dec = case
    kept = [(r["message_id"], r["incident_id"], r["gun_stolen"]) for r in dec
            if r["gun_stolen"] is not None and B.STATUS.search(r["gun_stolen"])]
    assert_same_rows(feed.status_matches(spark, tables).collect(), kept)
    assert feed.stolen_or_unknown_count(spark, tables).collect()[0][0] == sum(B.matches(r) for r in dec)
    per = defaultdict(lambda: [0, 0])
    for r in dec:
        per[r["state"]][0] += B.matches(r)
        per[r["state"]][1] += 1
    assert_same_rows(feed.stolen_or_unknown_by_state(spark, tables).collect(), [(s, c, t) for s, (c, t) in per.items() if c])
    assert_same_rows(feed.gun_status_breakdown(spark, tables).collect(), B.gun_status_breakdown(dec))


def test_packed_fields(spark, case):
    tables, _, dec = case
    chars = Counter()
    for r in dec:
        chars.update(set(B.pieces(r["incident_characteristics"])))
    assert_same_rows(feed.characteristics_counts(spark, tables).collect(), chars.items())
    assert_same_rows(feed.participant_rows(spark, tables).collect(), B.participant_rows(dec))


def test_drift_and_validation(spark, case):
    tables, raw, dec = case
    assert_same_rows(feed.unknown_and_absent_fields(spark, tables).collect(), B.field_census(raw))
    mism = [(r["message_id"], r["ordering_key"], r["state"]) for r in dec if r["ordering_key"] != r["state"]]
    assert_same_rows(feed.ordering_key_mismatches(spark, tables).collect(), mism)
    lags = Counter()
    for r in dec:
        day = B.parse_day(r["date"])
        lags[None if day is None else (r["publish_time"].date() - day).days] += 1
    assert_same_rows(feed.arrival_lag_profile(spark, tables).collect(), lags.items())


def test_city_keys(spark, case):
    tables, _, dec = case
    states, rows = defaultdict(set), Counter()
    for r in dec:
        if r["city_or_county"] is None:
            continue
        rows[r["city_or_county"]] += 1
        if r["state"] is not None:
            states[r["city_or_county"]].add(r["state"])
    namesakes = [(c, len(s), rows[c]) for c, s in states.items() if len(s) >= 2]
    assert_same_rows(feed.city_namesakes(spark, tables).collect(), namesakes)
    groups = defaultdict(set)
    for c in rows:
        groups[B.canonical(c)].add(c)
    variants = [(k, sorted(v), sum(rows[x] for x in v)) for k, v in groups.items() if len(v) >= 2]
    assert_same_rows(feed.city_spelling_variants(spark, tables).collect(), variants)


def test_incident_versions(spark, case):
    tables, _, dec = case
    best = B.latest_per_incident(dec)
    cols = ["message_id", "publish_time", "date", "state", "city_or_county", "n_killed", "n_injured", "gun_stolen"]
    assert_same_rows(
        feed.latest_record_per_incident(spark, tables).collect(), [(k, *[r[c] for c in cols]) for k, r in best.items()]
    )
    cas = defaultdict(lambda: [0, 0, 0])
    for r in list(best.values()) + [r for r in dec if r["incident_id"] is None]:
        a = cas[r["state"]]
        a[0] += 1
        a[1] += r["n_killed"] or 0
        a[2] += r["n_injured"] or 0
    assert_same_rows(feed.casualty_totals_by_state(spark, tables).collect(), [(s, *v) for s, v in cas.items()])
    msgs = defaultdict(set)
    times = defaultdict(list)
    for r in dec:
        if r["incident_id"] is not None:
            msgs[r["incident_id"]].add(r["message_id"])
            times[r["incident_id"]].append(r["publish_time"])
    rep = [(k, len(v), min(times[k]), max(times[k])) for k, v in msgs.items() if len(v) >= 2]
    assert_same_rows(feed.republished_incidents(spark, tables).collect(), rep)


def test_estimates_within_bounds(spark, case):
    tables, _, dec = case
    exact = defaultdict(set)
    for r in dec:
        exact[r["state"]]
        if r["city_or_county"] is not None:
            exact[r["state"]].add(r["city_or_county"])
    got = dict(feed.approx_distinct_cities_per_state(spark, tables).collect())
    assert set(got) == set(exact)
    for s, cities in exact.items():
        n = len(cities)
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n
    ids = {r["incident_id"] for r in dec if r["incident_id"] is not None}
    est = feed.approx_distinct_incidents(spark, tables).collect()[0][0]
    assert abs(est - len(ids)) <= 0.02 * len(ids)
    n = len(dec)
    counts = Counter(r["city_or_county"] for r in dec)
    hh = dict(feed.approx_heavy_hitter_cities(spark, tables).collect())
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(hh)
    assert all(counts[c] >= 0.005 * n and abs(hh[c] - counts[c]) <= 0.001 * n for c in hh)
    sizes = sorted(Counter(B.batch_end(r["publish_time"]) for r in dec).values())
    for q, v in feed.approx_batch_size_quantiles(spark, tables).collect():
        ranks = [i for i, s in enumerate(sizes) if s == v]
        assert ranks and min(abs(i - q * len(sizes)) for i in ranks) <= 0.01 * len(sizes) + 1


def test_export_scans(spark, case):
    tables, _, _ = case
    typed = [(r["file_name"], r["line_no"], *[r[f] for f in FIELDS]) for r in B.export_lines(tables)]
    assert_same_rows(exports.json_scan_typed(spark, tables).collect(), typed, "typed")
    loose = [(r["file_name"], r["line_no"], *[r[f] for f in FIELDS]) for r in B.export_lines(tables, loose=True)]
    assert_same_rows(exports.json_scan_loose(spark, tables).collect(), loose, "loose")
    assert_same_rows(exports.backfill_archive_from_exports(spark, tables).collect(), typed, "backfill")
    import pyarrow.parquet as pq

    bad = [
        (r["file_name"], r["line_no"], r["line"])
        for r in pq.read_table(f"{tables}/export_lines.parquet").to_pylist()
        if B.clean_line(r["line"]).strip() != "" and B.parse_object(B.scrub_token(B.clean_line(r["line"]))) is None
    ]
    got = exports.quarantined_export_lines(spark, tables).select("file_name", "line_no", "text").collect()
    assert_same_rows(got, bad, "export quarantine")


def test_monitoring_jobs(spark, case):
    tables, raw, dec = case
    trend = defaultdict(lambda: [0, 0, 0])
    for m in raw:
        a = trend[(m["producer"], m["publish_time"].date())]
        a[0] += 1
        a[1] += B.decode_payload(m["payload"]) is None
        try:
            m["payload"].decode("utf-8")
        except UnicodeDecodeError:
            a[2] += 1
    assert_same_rows(feed.decode_trend_by_producer(spark, tables).collect(), [(*k, *v) for k, v in trend.items()])
    shares = []
    for t, counts in B.per_batch_counts(dec, "state").items():
        (_, key, top), total = B.ranked(counts, 1)[0], sum(counts.values())
        shares.append((B.fmt_time(t), total, key, top, top / total))
    assert_same_rows(feed.hot_key_share(spark, tables).collect(), shares)
