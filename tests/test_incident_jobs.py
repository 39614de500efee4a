"""Jobs about incidents in their newest version, over whole tables, against plain Python."""

import datetime as dt
import itertools
import math
import re
from collections import defaultdict

import pytest

import brute_jobs as B
from compare import assert_same_rows
from incidentflow.operators.nearby import near_repeats
from incidentflow.plans import streams

PEOPLE = ["age", "age_group", "gender", "name", "relationship", "status", "type"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    decoded = B.decoded_rows(B.load_feed(tables))
    return tables, decoded, B.latest_per_incident(decoded)


def km(a, b):
    (lat, lon), (other, far) = (map(math.radians, x) for x in (a, b))
    h = math.sin((other - lat) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((far - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def every_near_repeat(rows):
    """``rows`` are (incident, day number, latitude, longitude)."""
    by_day = defaultdict(list)
    for row in rows:
        by_day[row[1]].append(row)
    for key, day, *place in rows:
        near = [(km(place, other[2:]), later) for later in range(15) for other in by_day.get(day + later, []) if other[0] != key and abs(other[2] - place[0]) < 0.1]
        near = [x for x in near if x[0] <= 10]
        if near:
            yield key, len(near), round(min(near)[0], 6), min(later for _, later in near)


def rounded(rows):
    return [(r.incident_id, r.repeats, round(r.nearest_km, 6), r.first_days) for r in rows]


@pytest.mark.parametrize("crowd", [2, 5000])
def test_near_repeats_at_the_edges_of_the_map(spark, crowd):
    places = [(0, 179.99), (0, -179.99), (0, 180), (0, -180), (89.99, 10), (89.99, -170), (-90, 5), (-89.95, 100), (45, 7), (45.05, 7.05), (45.5, 7), (45, 7)]
    rows = [(k, 20_000 + 3 * n, float(lat), float(lon)) for k, (n, (lat, lon)) in enumerate(itertools.product(range(7), places))]
    table = spark.createDataFrame(rows + [(900, None, 1.0, 1.0), (901, 20_000, 91.0, 1.0), (902, 20_000, None, 1.0)], "incident_id int, n int, latitude double, longitude double")
    found = near_repeats(table.selectExpr("incident_id", "date_from_unix_date(n) as day", "latitude", "longitude"), crowd=crowd)
    assert_same_rows(rounded(found.collect()), every_near_repeat(rows))


def joined(record, fields):
    found = {}
    for name, field in fields.items():
        for piece in B.pieces(record[field]):
            index, mark, value = piece.partition("::")
            if mark and re.fullmatch("[0-9]+", index) and int(index) < 2**31:
                found.setdefault(int(index), {}).setdefault(name, value)
    return [(k, *[found[k].get(name) for name in fields]) for k in sorted(found)]


def unpacked(record):
    people = joined(record, {name: f"participant_{name}" for name in PEOPLE})
    people = [(k, int(age) if age and re.fullmatch("[0-9]+", age) else None, *rest) for k, age, *rest in people]
    return joined(record, {"type": "gun_type", "status": "gun_stolen"}), people, B.pieces(record["incident_characteristics"]), B.pieces(record["sources"])


def test_casualty_alerts(spark, case):
    tables, decoded, _ = case
    reached = defaultdict(set)
    for r in decoded:
        if r["incident_id"] is not None and (r["n_killed"] or 0) + (r["n_injured"] or 0) >= 4:
            reached[r["incident_id"]].add((r["message_id"], r["n_killed"], r["n_injured"]))
    got = streams.mass_casualty_alerts(spark, tables).collect()
    assert sorted(r.incident_id for r in got) == sorted(reached)
    assert all(tuple(r)[1:] in reached[r.incident_id] for r in got)
