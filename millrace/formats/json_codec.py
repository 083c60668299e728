"""Codec for messages whose key and value are each a single UTF-8 JSON object."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.formats.codec import merge_field_types
from millrace.functions.columns import all_of, with_computed_once
from millrace.schemas import Topic

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Spark already parses these types strictly. Others are read as variants to preserve their JSON type.
_INTEGERS = ("int", "bigint")
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class JsonCodec:
    """Encodes compact JSON with explicit nulls and decodes strictly, without coercion between JSON types."""

    def encode(self, df: DataFrame, topic: Topic) -> DataFrame:
        schemas = {"msg_key": topic.key_types, "msg_value": topic.value_types}
        payloads = {
            name: _serialize_record(F.struct(*types), with_nulls=True)
            for name, types in schemas.items()
        }
        return df.withColumns(payloads).drop(*topic.columns)

    def decode(self, messages: DataFrame, *topics: Topic) -> DataFrame:
        keyed_df = _with_parsed_record(
            messages, "key", merge_field_types(topic.key_types for topic in topics)
        )
        return _with_parsed_record(
            keyed_df, "value", merge_field_types(topic.value_types for topic in topics)
        )


def payload_field_map(payload: Column) -> Column:
    """Parse all top-level fields of a valid payload, declared or not, into a string map. JSON nulls stay null."""
    return F.from_json(payload.cast("string"), "map<string,string>")


def _serialize_record(record: Column | str, with_nulls: bool) -> Column:
    return F.to_json(
        record, {"ignoreNullFields": str(not with_nulls), **_TIME_FORMAT}
    ).cast("binary")


def _with_parsed_record(
    messages: DataFrame, output_col: str, types: Mapping[str, str]
) -> DataFrame:
    """Parse ``msg_<output_col>`` into the struct column ``output_col``.

    Plain ``from_json`` is fast but lenient, so its result is used only if it round-trips to the same bytes.
    Most messages take this fast path. The rest fall back to strict parsing, which is several times slower.
    """
    payload = F.col(f"msg_{output_col}")
    lenient = F.from_json(
        payload.cast("string"),
        ", ".join(f"`{name}` {dtype}" for name, dtype in types.items()),
    )
    round_trips = (_serialize_record("_plain", with_nulls=False) == payload) | (
        _serialize_record("_plain", with_nulls=True) == payload
    )
    parsed_df = (
        messages.withColumn("_plain", lenient)
        .withColumn("_exact", F.when(round_trips, F.col("_plain")))
        .withColumn(
            "_strict", F.when(F.col("_exact").isNull(), _parse_strictly(payload, types))
        )
    )
    record = F.coalesce("_exact", _validated_record("_strict", payload, types))
    return with_computed_once(parsed_df, **{output_col: record}).drop(
        "_plain", "_exact", "_strict"
    )


def _parse_strictly(payload: Column, types: Mapping[str, str]) -> Column:
    """Parse ``{"parts": [sentinel, payload, sentinel]}``, where the sentinel object holds the payload's checksum.

    Spark's parser stops after the first value and would accept trailing garbage. The sentinels end up
    at the expected indices only if the payload is exactly one JSON value.
    """
    sentinel = F.concat(F.lit('{"_checksum":'), _checksum(payload), F.lit("}"))
    text = F.try_validate_utf8(payload.cast("string"))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields = (
        f"`{name}`: {dtype if dtype in _INTEGERS else 'variant'}"
        for name, dtype in types.items()
    )
    element_schema = ", ".join([*fields, "_checksum: string"])
    return F.from_json(
        wrapped, f"parts array<struct<{element_schema}>>, error string", _PARSER_OPTIONS
    )


def _checksum(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _validated_record(
    parsed_col: str, payload: Column, types: Mapping[str, str]
) -> Column:
    parts = F.col(f"{parsed_col}.parts")
    sentinels_match = all_of(
        F.get(parts, index)["_checksum"] == _checksum(payload) for index in (0, 2)
    )
    is_object = (
        parts.isNotNull()
        & (F.size(parts) == 3)
        & F.get(parts, 1).isNotNull()
        & sentinels_match
    )
    # Spark keeps parsing after any error inside a field. Reparsing with no fields reports only syntax errors.
    is_valid = (
        F.col(f"{parsed_col}.error").isNull()
        | _parse_strictly(payload, {})["error"].isNull()
    )
    fields = (
        F.expr(_typed_field_sql(f"{parsed_col}.parts[1].`{name}`", dtype)).alias(name)
        for name, dtype in types.items()
    )
    return F.when(is_object & is_valid, F.struct(*fields))


def _typed_field_sql(field: str, dtype: str) -> str:
    """Build SQL that casts a parsed field to ``dtype``, giving null for a JSON type mismatch or out-of-range value."""
    if dtype in _INTEGERS:
        return field
    if dtype == "binary":
        return f"try_to_binary({_typed_field_sql(field, 'string')}, 'base64')"
    if dtype in ("date", "timestamp_ntz"):
        return f"try_cast({_typed_field_sql(field, 'string')} AS {dtype})"
    if dtype in ("string", "boolean"):
        type_check = f"= '{dtype.upper()}'"
    elif dtype.startswith("decimal") or dtype in ("float", "double"):
        type_check = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    else:
        raise ValueError(f"JSON messages cannot carry a column of type {dtype}")
    return f"CASE WHEN schema_of_variant({field}) {type_check} THEN try_cast({field} AS {dtype}) END"
