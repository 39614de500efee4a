"""Schemas of the incident record, the queue feed, the export files and the metric tables.

The incident record is a flat object of 28 nullable fields. Its typed form is what
every decoder produces; the loose form keeps everything but
``congressional_district`` as text so that badly typed values survive a scan.
Both are also shipped as Spark ``StructType`` JSON documents under ``resources/``.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import types as T

# The 28 incident fields in record order, with their typed Spark type names.
INCIDENT_FIELD_TYPES: list[tuple[str, str]] = [
    ("incident_id", "int"),
    ("date", "string"),
    ("state", "string"),
    ("city_or_county", "string"),
    ("address", "string"),
    ("n_killed", "int"),
    ("n_injured", "int"),
    ("incident_url", "string"),
    ("incident_url_fields_missing", "boolean"),
    ("congressional_district", "double"),
    ("gun_stolen", "string"),
    ("gun_type", "string"),
    ("incident_characteristics", "string"),
    ("latitude", "double"),
    ("location_description", "string"),
    ("longitude", "double"),
    ("n_guns_involved", "string"),
    ("notes", "string"),
    ("participant_age", "string"),
    ("participant_age_group", "string"),
    ("participant_gender", "string"),
    ("participant_name", "string"),
    ("participant_relationship", "string"),
    ("participant_status", "string"),
    ("participant_type", "string"),
    ("sources", "string"),
    ("state_house_district", "double"),
    ("state_senate_district", "double"),
]

INCIDENT_FIELDS: list[str] = [name for name, _ in INCIDENT_FIELD_TYPES]

# The seven packed participant fields, each "index::value" pieces joined by "||".
PARTICIPANT_FIELDS: list[str] = [
    "participant_age",
    "participant_age_group",
    "participant_gender",
    "participant_name",
    "participant_relationship",
    "participant_status",
    "participant_type",
]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _load_schema(resource: str) -> T.StructType:
    text = resources.files("incidentflow.resources").joinpath(resource).read_text("utf-8")
    return schema_from_document(text)


def schema_from_document(text: str) -> T.StructType:
    """Build a ``StructType`` from its JSON document (``StructType.json()`` format)."""
    return T.StructType.fromJson(json.loads(text))


def typed_incident_schema() -> T.StructType:
    """The typed 28-field incident schema, loaded from its schema document."""
    return _load_schema("incident_schema.json")


def loose_incident_schema() -> T.StructType:
    """27 text fields and a double ``congressional_district``, loaded from its document."""
    return _load_schema("incident_schema_loose.json")


FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def keyed_metric_schema(key: str) -> T.StructType:
    """``(key STRING, count BIGINT, time STRING)``: per-batch logs and running totals."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("time", T.StringType()),
        ]
    )


COUNT_LOG_SCHEMA = T.StructType(
    [T.StructField("count", T.LongType()), T.StructField("time", T.StringType())]
)

# Stored metric tables by name, with the key column each one carries (None: no key).
METRIC_TABLE_KEYS: dict[str, str | None] = {
    "state_batch": "state",
    "city_or_county_batch": "city_or_county",
    "gun_stolen_batch": None,
    "state_totals": "state",
    "city_or_county_totals": "city_or_county",
}


def metric_table_schema(name: str) -> T.StructType:
    if name not in METRIC_TABLE_KEYS:
        raise ValueError(f"unknown metric table {name!r}; known: {sorted(METRIC_TABLE_KEYS)}")
    key = METRIC_TABLE_KEYS[name]
    return COUNT_LOG_SCHEMA if key is None else keyed_metric_schema(key)
