"""Strict decoding of one JSON object per text into the 28 incident fields.

One JVM-side parse per text, of an array that holds the text and an end mark, gives a
variant that tells whether the text is exactly one JSON value (else the mark is not the
second and last element) and, per field, which JSON kind it holds and its value.

The object is cast once to a struct of per-field variants (one pass over its fields
rather than a lookup per field). The variant normalises numbers (``3.0`` becomes
``3``), so a number that lands in a text field takes its literal text from the raw
JSON instead, and only on rows where that field holds a number. In text that parsed
as JSON, a quote preceded by ``{`` or ``,`` and followed by the name, a closing
quote and ``:`` can only open a key, so a plain search finds the numbers of that name.

Conversion rules: integer fields take any JSON number truncated toward zero, double
fields any number, boolean fields ``true``/``false``, text fields a string exactly or
a number as its text; any other kind of value is null. Absent fields are null and
unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentflow.schema import typed_incident_schema

REASON_COL = "reject_reason"
JSON_OBJECT_START = r"^[ \t\r\n]*\{"

REJECT_EMPTY = "empty"
REJECT_NOT_OBJECT = "not_an_object"
REJECT_MALFORMED = "malformed_json"


PARSED_COL = "_json"
OBJECT_COL = "_object"
# Follows the text in the parsed array. Only if it is the second element and the last is the
# text one whole value: a bracket in the text would end the array before it.
END = "~end~"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Add ``_json``, the variant of ``[<text>]``, parsed once per row.

    The parse sits in a generator so that Catalyst cannot inline it into later
    filters and projections (a filter on the reject reason would otherwise be pushed
    below the parse and re-run it); everything downstream reads the parsed column.
    """
    # An object may repeat a key; its last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.inline(F.array(F.struct(_wrapped(F.col(text)).alias(PARSED_COL)))))


def reject_reason(text: Column, parsed: Column | None = None) -> Column:
    """Null when ``text`` is exactly one JSON object, else a short reason label.

    ``parsed`` is the text's column from :func:`with_parsed_json`, when present."""
    wrapped = _wrapped(text) if parsed is None else parsed
    marked = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == END, F.lit(False))
    single = marked & F.variant_get(wrapped, "$[2]", "variant").isNull()
    is_object = text.rlike(JSON_OBJECT_START)
    return (
        F.when(text.isNull() | (F.trim(text, F.lit(" \t\r\n")) == ""), F.lit(REJECT_EMPTY))
        .when(wrapped.isNull() | ~marked & F.variant_get(wrapped, "$[1]", "variant").isNull(), F.lit(REJECT_MALFORMED))
        .when(~single | ~is_object, F.lit(REJECT_NOT_OBJECT))
    )


# The fields' conversions are written as SQL text: as columns they would take thousands of calls
# to the JVM, which every micro-batch of a stream would repeat.
_NUMERIC = "({kind} in ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') or startswith({kind}, 'DECIMAL'))"
# What precedes a key of the field's name in an object, and the JSON number that is its value.
_NUMBER = r"""([{{,][ \t\r\n]*)"{field}"[ \t\r\n]*:[ \t\r\n]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"""
_WRITTEN = "regexp_extract_all({text}, r'{number}', 2)"
# Nested objects may have keys of the same name, so the number must also be equal.
_EQUAL = "filter({written}, x -> try_cast(x as double) = try_variant_get({value}, '$', 'double'))"
# Only where equal numbers are written differently does it take a second parse: with their places
# in the list put in for the numbers, the object has the place of its own.
_NUMBERED = """array_join(transform(split({text}, r'{number}', -1), (part, k) -> part || coalesce(
    get(regexp_extract_all({text}, r'{number}', 1), k) || '"{field}":' || (k + 1), '')), '')"""
_LITERAL = """coalesce(case when size(array_distinct({equal})) <= 1 then try_element_at({equal}, 1)
    else try_element_at({written}, try_variant_get(try_parse_json({numbered}), '$.{field}', 'int')) end, {string})"""


def _conversion(field: T.StructField, text: str, loose: bool) -> str:
    value = f"{OBJECT_COL}.`{field.name}`"
    kind = f"schema_of_variant({value})"
    numeric = _NUMERIC.format(kind=kind)
    if isinstance(field.dataType, (T.IntegerType, T.DoubleType)):
        return f"case when {numeric} then try_variant_get({value}, '$', '{field.dataType.simpleString()}') end"
    if isinstance(field.dataType, T.BooleanType):
        return f"case when {kind} = 'BOOLEAN' then variant_get({value}, '$', 'boolean') end"
    if isinstance(field.dataType, T.StringType):
        names = {"text": text, "field": field.name, "value": value, "number": _NUMBER.format(field=field.name), "string": f"variant_get({value}, '$', 'string')"}
        names["written"] = _WRITTEN.format(**names)
        names["equal"] = _EQUAL.format(**names)
        names["numbered"] = _NUMBERED.format(**names)
        # Loose text fields also take booleans and nested values, by their JSON text.
        other = f"{kind} <> 'VOID'" if loose else f"{kind} = 'STRING'"
        return f"case when {numeric} then {_LITERAL.format(**names)} when {other} then {names['string']} end"
    raise TypeError(f"unsupported incident field type {field.dataType}")


def with_incident_fields(
    df: DataFrame, text: str, schema: T.StructType | None = None, loose: bool = False, only: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Add the reject reason and the incident fields of ``schema`` to ``df``, which has the column
    ``text`` and its parsed form from :func:`with_parsed_json`; the latter goes.

    ``text`` must already be scrubbed of bare NaN tokens. Rows whose text is not one JSON object
    have nulls. With ``loose`` set, text fields take any non-null JSON value as its text, so
    booleans and nested values survive too. ``only`` restricts decoding to the named fields, so
    a job pays only for the fields it reads.
    """
    fields = [f for f in schema or typed_incident_schema() if only is None or f.name in only]
    holder = T.StructType([T.StructField(f.name, T.VariantType()) for f in fields]).simpleString()
    reason = reject_reason(F.col(text), F.col(PARSED_COL)).alias(REASON_COL)
    split = df.select("*", reason, F.try_variant_get(PARSED_COL, "$[0]", holder).alias(OBJECT_COL)) if fields else df.select("*", reason)
    return split.select("*", *[F.expr(_conversion(f, text, loose)).alias(f.name) for f in fields]).drop(PARSED_COL, OBJECT_COL)


def field_names(text: Column) -> Column:
    """Top-level field names of a JSON object text, in order (null for non-objects)."""
    return F.json_object_keys(text)
