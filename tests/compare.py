"""Order-free comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(got, expected, label=""):
    g, e = rows_of(got), rows_of(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
