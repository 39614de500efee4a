"""Payload text repair, as column expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN outside JSON string literals. The \G anchor chains each match to the end
# of the previous one, so the scan walks the text from its start: runs of ordinary
# characters, whole string literals (a backslash escapes the next character) and lone
# N's are carried over unchanged in group 1, and the NaN that follows them is replaced.
# An unterminated string literal stops the scan, so nothing inside it changes.
NAN_TOKEN_PATTERN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'

# Leading byte-order mark and trailing carriage return of a text-file line.
LINE_BOM_PATTERN = "^﻿"
LINE_CR_PATTERN = r"\r\z"
BLANK_LINE_PATTERN = r"(?U)^\s*\z"


def decode_utf8(payload: Column) -> Column:
    """Binary payload to text; every byte that is not valid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def scrub_nan_token(text: Column) -> Column:
    """Replace bare ``NaN`` tokens by ``null``; ``NaN`` inside quoted strings stays text."""
    return F.regexp_replace(text, NAN_TOKEN_PATTERN, "$1null")


def scrub_nan_literal(text: Column) -> Column:
    """Replace every ``NaN``, quoted or not, by ``null`` (the original decoder's rule)."""
    return F.replace(text, F.lit("NaN"), F.lit("null"))


def scrub_nan(text: Column, mode: str = "token") -> Column:
    if mode == "token":
        return scrub_nan_token(text)
    if mode == "literal":
        return scrub_nan_literal(text)
    raise ValueError(f"unknown NaN scrub mode {mode!r}; use 'token' or 'literal'")


def clean_export_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, LINE_BOM_PATTERN, ""), LINE_CR_PATTERN, "")


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_LINE_PATTERN)
