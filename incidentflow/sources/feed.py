"""Decoding queue messages into typed incident records.

A message payload is UTF-8 bytes holding one JSON object, where a bare ``NaN`` means
null. Decoding repairs invalid UTF-8, scrubs the NaN tokens, checks that the text is
exactly one JSON object and converts the 28 fields. Messages that fail are either
fatal (the default) or set aside for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentflow.functions.json_decode import PARSED_COL, REASON_COL, reject_reason, with_incident_fields, with_parsed_json
from incidentflow.functions.text import decode_utf8, is_valid_utf8, scrub_nan
from incidentflow.schema import INCIDENT_FIELDS

TEXT_COL = "_text"
MESSAGE_KEYS = ("message_id", "publish_time")


def with_decoded_payload(
    df: DataFrame, payload: str = "payload", nan_mode: str = "token", fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Add the scrubbed text, the reject reason (null when it decodes) and the incident
    fields (all 28, or only ``fields``)."""
    text = scrub_nan(decode_utf8(F.col(payload)), nan_mode)
    staged = with_parsed_json(df.withColumn(TEXT_COL, text), TEXT_COL)
    return with_incident_fields(staged, TEXT_COL, only=fields)


def fail_on_reject(df: DataFrame, what: Column) -> DataFrame:
    """Keep decodable rows and raise on the first undecodable one."""
    check = F.when(F.col(REASON_COL).isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("undecodable record ("), F.col(REASON_COL), F.lit("): "), what.cast("string")))
    )
    return df.where(check)


def decode_messages(
    df: DataFrame,
    on_error: str = "fail",
    keep: tuple[str, ...] = MESSAGE_KEYS,
    payload: str = "payload",
    nan_mode: str = "token",
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Typed incidents from queue messages: ``keep`` columns plus the 28 fields (or
    only ``fields``).

    ``on_error="fail"`` raises on an undecodable payload; ``"quarantine"`` leaves such
    rows out (write them aside with :func:`rejected_messages`).
    """
    decoded = with_decoded_payload(df, payload, nan_mode, fields)
    if on_error == "fail":
        decoded = fail_on_reject(decoded, F.col(keep[0]) if keep else F.lit("?"))
    elif on_error == "quarantine":
        decoded = decoded.where(F.col(REASON_COL).isNull())
    else:
        raise ValueError(f"unknown on_error mode {on_error!r}; use 'fail' or 'quarantine'")
    return decoded.select(*keep, *(fields or INCIDENT_FIELDS))


def rejected_messages(df: DataFrame, payload: str = "payload", nan_mode: str = "token") -> DataFrame:
    """Messages whose payload does not decode, as received, with a reason label."""
    text = scrub_nan(decode_utf8(F.col(payload)), nan_mode)
    staged = with_parsed_json(df.withColumn(TEXT_COL, text), TEXT_COL)
    flagged = staged.withColumn("reason", reject_reason(F.col(TEXT_COL), F.col(PARSED_COL)))
    return flagged.where(F.col("reason").isNotNull()).drop(TEXT_COL, PARSED_COL)


def payload_health(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Per message: whether its payload is rejected and whether it is valid UTF-8."""
    text = scrub_nan(decode_utf8(F.col(payload)))
    staged = with_parsed_json(df.withColumn(TEXT_COL, text), TEXT_COL)
    return staged.select(
        "*",
        reject_reason(F.col(TEXT_COL), F.col(PARSED_COL)).isNotNull().alias("rejected"),
        is_valid_utf8(F.col(payload)).alias("valid_utf8"),
    ).drop(TEXT_COL, PARSED_COL)
