"""Plain-Python versions of the feed jobs, over rows decoded by ``brute_decode``."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from brute_decode import FIELDS, clean_line, convert, decode_payload, parse_object, scrub_token

STATUS = re.compile(r"::(?:Unknown|Stolen)(?:\|\||\Z)")
HOUR = 3600


def load_feed(tables: str) -> list[dict]:
    rows = pq.read_table(f"{tables}/feed_messages.parquet").to_pylist()
    for r in rows:
        r["publish_time"] = r["publish_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def decoded_rows(feed: list[dict]) -> list[dict]:
    out = []
    for m in feed:
        rec = decode_payload(m["payload"])
        if rec is not None:
            out.append({**m, **rec})
    return out


def batch_end(ts: dt.datetime) -> int:
    secs = int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 1)
    return (secs // HOUR + 1) * HOUR


def fmt_time(epoch: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)).strftime("%Y-%m-%d %H:%M:%S")


def rank_key(key, count):
    return (-count, key is not None, key or "")


def ranked(counts: dict, n: int):
    items = sorted(counts.items(), key=lambda kv: rank_key(kv[0], kv[1]))[:n]
    return [(i + 1, k, c) for i, (k, c) in enumerate(items)]


def matches(rec) -> bool:
    return rec["incident_id"] is not None and rec["gun_stolen"] is not None and bool(STATUS.search(rec["gun_stolen"]))


def per_batch_counts(dec, key):
    out = defaultdict(Counter)
    for r in dec:
        out[batch_end(r["publish_time"])][r[key]] += 1
    return out


def top_per_batch(dec, key, n=10):
    return [
        (fmt_time(t), rank, k, c) for t, counts in per_batch_counts(dec, key).items() for rank, k, c in ranked(counts, n)
    ]


def pieces(packed):
    return [p for p in (packed or "").split("||") if p != ""] if packed is not None else []


def status_of(piece):
    return piece.split("::", 1)[1] if "::" in piece else None


def gun_status_breakdown(dec):
    guns, incidents = Counter(), Counter()
    for r in dec:
        if r["gun_stolen"] is None:
            continue
        sts = [status_of(p) for p in pieces(r["gun_stolen"])]
        guns.update(sts)
        incidents.update(set(sts))
    return [(s, guns[s], incidents[s]) for s in guns]


def participant_rows(dec):
    names = ["participant_age", "participant_age_group", "participant_gender", "participant_name",
             "participant_relationship", "participant_status", "participant_type"]
    out = []
    for r in dec:
        maps = {}
        for f in names:
            m = {}
            for p in pieces(r[f]):
                if "::" not in p:
                    continue
                i, v = p.split("::", 1)
                if re.fullmatch(r"[0-9]+", i) and int(i) < 2**31 and int(i) not in m:
                    m[int(i)] = v
            maps[f] = m
        for idx in set().union(*[m.keys() for m in maps.values()]):
            age = maps["participant_age"].get(idx)
            age_i = int(age) if age is not None and re.fullmatch(r"[0-9]+", age) and int(age) < 2**31 else None
            out.append((r["message_id"], idx, age_i, *[maps[f].get(idx) for f in names[1:]]))
    return out


def field_census(feed):
    out = Counter()
    for m in feed:
        pairs = parse_object(scrub_token(m["payload"].decode("utf-8", "replace")))
        if pairs is None:
            continue
        keys = {k for k, _ in pairs}
        for k in keys - set(FIELDS):
            out[("unknown", k)] += 1
        for k in set(FIELDS) - keys:
            out[("absent", k)] += 1
    return [(k, f, n) for (k, f), n in out.items()]


def parse_day(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def canonical(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def latest_per_incident(dec):
    best = {}
    for r in dec:
        if r["incident_id"] is None:
            continue
        k = r["incident_id"]
        if k not in best or (r["publish_time"], r["message_id"]) > (best[k]["publish_time"], best[k]["message_id"]):
            best[k] = r
    return best


def export_lines(tables, loose=False):
    rows = pq.read_table(f"{tables}/export_lines.parquet").to_pylist()
    out = []
    for r in rows:
        text = clean_line(r["line"])
        if text.strip() == "":
            continue
        pairs = parse_object(scrub_token(text))
        if pairs is not None:
            out.append({"file_name": r["file_name"], "line_no": r["line_no"], **convert(pairs, loose)})
    return out
