"""A plain-Python decoder used as a brute-force check of the Spark decoder.

It follows the same written rules with a character-by-character scanner and the
standard ``json`` module, and shares no code with the library.
"""

from __future__ import annotations

import json

TYPED = [
    ("incident_id", "int"), ("date", "string"), ("state", "string"), ("city_or_county", "string"),
    ("address", "string"), ("n_killed", "int"), ("n_injured", "int"), ("incident_url", "string"),
    ("incident_url_fields_missing", "boolean"), ("congressional_district", "double"),
    ("gun_stolen", "string"), ("gun_type", "string"), ("incident_characteristics", "string"),
    ("latitude", "double"), ("location_description", "string"), ("longitude", "double"),
    ("n_guns_involved", "string"), ("notes", "string"), ("participant_age", "string"),
    ("participant_age_group", "string"), ("participant_gender", "string"), ("participant_name", "string"),
    ("participant_relationship", "string"), ("participant_status", "string"), ("participant_type", "string"),
    ("sources", "string"), ("state_house_district", "double"), ("state_senate_district", "double"),
]
FIELDS = [n for n, _ in TYPED]


def scrub_token(text: str) -> str:
    out, i, n, in_str = [], 0, len(text), False
    while i < n:
        c = text[i]
        if in_str:
            out.append(c)
            if c == "\\" and i + 1 < n:
                out.append(text[i + 1])
                i += 2
                continue
            if c == '"':
                in_str = False
            i += 1
            continue
        if c == '"':
            in_str = True
            out.append(c)
            i += 1
        elif text.startswith("NaN", i):
            out.append("null")
            i += 3
        else:
            out.append(c)
            i += 1
    return "".join(out)


class _Obj(list):
    pass


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text: str):
    """The decoded object as a list of (key, value) pairs, or None when rejected."""
    try:
        value = json.loads(text, object_pairs_hook=_Obj, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, _Obj) else None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def convert(pairs, loose: bool = False) -> dict:
    obj = dict(pairs)
    row = {}
    for name, kind in TYPED:
        v = obj.get(name)
        if loose and name != "congressional_district":
            kind = "loose"
        if v is None:
            row[name] = None
        elif kind == "int":
            row[name] = int(v) if _is_number(v) and -(2**31) <= int(v) < 2**31 else None
        elif kind == "double":
            row[name] = float(v) if _is_number(v) else None
        elif kind == "boolean":
            row[name] = v if isinstance(v, bool) else None
        elif kind == "string":
            row[name] = v if isinstance(v, str) else (repr(v) if _is_number(v) else None)
        else:
            if isinstance(v, str):
                row[name] = v
            elif isinstance(v, bool):
                row[name] = "true" if v else "false"
            elif _is_number(v):
                row[name] = repr(v)
            else:
                row[name] = json.dumps(v, separators=(",", ":"))
    return row


def decode_payload(payload: bytes):
    """Decoded fields of one queue payload, or None when it is rejected."""
    pairs = parse_object(scrub_token(payload.decode("utf-8", "replace")))
    return None if pairs is None else convert(pairs)


def clean_line(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line
