"""Decoding rules on small hand-made payloads, including deliberately broken ones."""

import pytest
from pyspark.sql import functions as F

from incidentflow.functions import batch_time as bt
from incidentflow.functions.status import stolen_or_unknown
from incidentflow.functions.text import decode_utf8, scrub_nan_literal, scrub_nan_token
from incidentflow.sources.feed import decode_messages, rejected_messages

KEEP = ["0::Unknown", "0::Stolen", "0::Not-stolen||1::Stolen", "0::Stolen||1::Not-stolen", "0::Unknown||1::Unknown",
        "0::Stolen||", "::Stolen", "0::x::Stolen", "a\n0::Stolen"]
DROP = ["0::Not-stolen", "0:Stolen|1:Unknown", "0::Stolen|1::Not-stolen", "0::stolen", "0::StolenX", "0::Stolen ",
        "Stolen", "", None]
# Whether these pass depends on whether a line break may end the text.
BROKEN = ["0::Stolen\n", "0::Unknown\r\n", "0::Stolen\u2028", "0::Stolen\u0085", "0::Unknown\r"]
BROKEN_TWICE = ["0::Stolen\n\n", "0::Stolen\r\r", "0::Stolen\n\r", "0::Stolen \n"]


@pytest.mark.parametrize("final_break", [True, False])
def test_status_truth_table(spark, final_break):
    rows = [(v, True) for v in KEEP] + [(v, False) for v in DROP + BROKEN_TWICE] + [(v, final_break) for v in BROKEN]
    df = spark.createDataFrame(rows, "g string, want boolean")
    got = df.select("g", "want", stolen_or_unknown(F.col("g"), final_break).alias("got")).collect()
    assert [r.g for r in got if r.got != r.want] == []


def _feed(spark, payloads):
    return spark.createDataFrame(
        [(i, None, None, None, p) for i, p in enumerate(payloads)],
        "message_id long, publish_time timestamp, ordering_key string, producer string, payload binary",
    )


def test_field_conversions(spark):
    # Made-up payloads, some deliberately malformed.
    payloads = [
        b'{"latitude": NaN, "gun_stolen": NaN, "incident_id": NaN}',
        b'{"notes": "NaNcy NaN", "n_guns_involved": 1.0, "n_killed": 3.0, "n_injured": -2.7}',
        b'{"incident_id": 6, "extra": 1, "state": "  Ohio ", "incident_url_fields_missing": true}',
        b'{"incident_id": "7", "latitude": "1.5", "state": 12, "incident_url_fields_missing": "true"}',
        b'{"city_or_county": "D\xe9lul", "n_guns_involved": 301500000.0}',
        b'{"incident_id": 5',
        b"null",
        b'[{"incident_id": 1}]',
        b"",
        b"   ",
        b'{"incident_id": 1} trailing',
        b"keepalive",
    ]
    got = {r.message_id: r for r in decode_messages(_feed(spark, payloads), on_error="quarantine").collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert (got[0].latitude, got[0].gun_stolen, got[0].incident_id) == (None, None, None)
    assert (got[1].notes, got[1].n_guns_involved, got[1].n_killed, got[1].n_injured) == ("NaNcy NaN", "1.0", 3, -2)
    assert (got[2].incident_id, got[2].state, got[2].incident_url_fields_missing) == (6, "  Ohio ", True)
    assert (got[3].incident_id, got[3].latitude, got[3].state, got[3].incident_url_fields_missing) == (None, None, "12", None)
    assert (got[4].city_or_county, got[4].n_guns_involved) == ("D�lul", "301500000.0")
    reasons = {r.message_id: r.reason for r in rejected_messages(_feed(spark, payloads)).collect()}
    assert set(reasons) == {5, 6, 7, 8, 9, 10, 11}
    assert reasons[8] == reasons[9] == "empty"


def test_numbers_keep_their_own_text(spark):
    # Made-up payloads whose nested objects repeat a field's name.
    payloads = {
        b'{"n_guns_involved":2.0,"extra":{"n_guns_involved":2}}': "2.0",
        b'{"extra":{"n_guns_involved":2.0}, "n_guns_involved" : 2, "more":[{ "n_guns_involved":2.00}]}': "2",
        b'{"n_guns_involved":2.0,"n_guns_involved":2.00,"extra":{"n_guns_involved":2e0}}': "2.00",
        b'{"extra":{"n_guns_involved":2},"n_guns_involved":"2.0"}': "2.0",
        b'{"extra":{"n_guns_involved":2}}': None,
    }
    rows = decode_messages(_feed(spark, list(payloads)), on_error="quarantine").collect()
    assert [r.n_guns_involved for r in sorted(rows, key=lambda r: r.message_id)] == list(payloads.values())


def test_fail_mode_raises(spark):
    feed = _feed(spark, [b'{"incident_id": 1}', b'{"incident_id": 2'])
    with pytest.raises(Exception, match="undecodable"):
        decode_messages(feed).collect()


def test_text_repairs(spark):
    df = spark.createDataFrame([(bytearray(b"A\xffB"),), (bytearray(b'{"a": NaN, "b": "NaNtuck"}'),)], "p binary")
    got = df.select(
        decode_utf8(F.col("p")).alias("t"),
        scrub_nan_token(decode_utf8(F.col("p"))).alias("token"),
        scrub_nan_literal(decode_utf8(F.col("p"))).alias("literal"),
    ).collect()
    assert got[0].t == "A�B"
    assert got[1].token == '{"a": null, "b": "NaNtuck"}'
    assert got[1].literal == '{"a": null, "b": "nulltuck"}'


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_batch_time_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1704092399999,), (1704092400000,)], "ms long")
        end = bt.batch_end_seconds(F.timestamp_millis("ms"))
        got = df.select(bt.format_batch_date(end), bt.format_batch_hour(end), bt.format_batch_time(end)).collect()
        assert [tuple(r) for r in got] == [("2024-01-01", "07", "2024-01-01 07:00:00"), ("2024-01-01", "08", "2024-01-01 08:00:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
