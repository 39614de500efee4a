"""JSON-lines export files: one incident record per line.

Blank and whitespace-only lines are skipped, a leading byte-order mark and a trailing
carriage return are ignored, and other lines decode exactly like queue payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.functions.json_decode import PARSED_COL, reject_reason, with_incident_fields, with_parsed_json
from incidentflow.functions.text import clean_export_line, is_blank, scrub_nan
from incidentflow.sources.feed import REASON_COL, TEXT_COL, fail_on_reject
from incidentflow.schema import typed_incident_schema

LINE_KEYS = ("file_name", "line_no")


def with_decoded_lines(
    df: DataFrame, schema: T.StructType | None = None, loose: bool = False, line: str = "line"
) -> DataFrame:
    """Non-blank lines with their scrubbed text, reject reason and decoded fields."""
    cleaned = df.withColumn("_clean", clean_export_line(F.col(line))).where(~is_blank(F.col("_clean")))
    staged = with_parsed_json(cleaned.withColumn(TEXT_COL, scrub_nan(F.col("_clean"))), TEXT_COL)
    return with_incident_fields(staged, TEXT_COL, schema, loose)


def decode_export_lines(
    df: DataFrame,
    on_error: str = "fail",
    schema: T.StructType | None = None,
    loose: bool = False,
    keep: tuple[str, ...] = LINE_KEYS,
) -> DataFrame:
    """Incidents from export lines: ``keep`` columns plus the fields of ``schema``."""
    schema = schema or typed_incident_schema()
    decoded = with_decoded_lines(df, schema, loose)
    if on_error == "fail":
        decoded = fail_on_reject(decoded, F.concat_ws(":", *[F.col(k).cast("string") for k in keep]))
    elif on_error == "quarantine":
        decoded = decoded.where(F.col(REASON_COL).isNull())
    else:
        raise ValueError(f"unknown on_error mode {on_error!r}; use 'fail' or 'quarantine'")
    return decoded.select(*keep, *[f.name for f in schema.fields])


def rejected_export_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Non-blank export lines that do not decode: file_name, line_no, text and reason."""
    cleaned = df.withColumn("_clean", clean_export_line(F.col(line))).where(~is_blank(F.col("_clean")))
    staged = with_parsed_json(cleaned.withColumn(TEXT_COL, scrub_nan(F.col("_clean"))), TEXT_COL)
    flagged = staged.withColumn("reason", reject_reason(F.col(TEXT_COL), F.col(PARSED_COL)))
    return flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col(line).alias("text"), "reason"
    )
