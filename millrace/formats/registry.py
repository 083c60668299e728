"""Registry of the Avro schemas that message frames reference by ID."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from millrace.formats.avro_records import NESTED, Field
from millrace.schemas import SchemaError, Topic

# The whole registry is sent to every task, so its size is capped.
MAX_SCHEMAS = 100_000
_AVRO_TYPES = {
    "bigint": "long",
    "binary": "bytes",
    "boolean": "boolean",
    "date": {"type": "int", "logicalType": "date"},
    "double": "double",
    "float": "float",
    "int": "int",
    "string": "string",
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}
_SPARK_TYPES = {
    avro_type: dtype
    for dtype, avro_type in _AVRO_TYPES.items()
    if isinstance(avro_type, str)
}
_TICK_MICROS = {"timestamp-millis": 1000, "timestamp-micros": 1}

logger = logging.getLogger(__name__)


class Schema(NamedTuple):
    """A registered schema version. ``fields`` is ``None`` if it is not a valid Avro record schema."""

    schema_id: int
    subject: str
    version_no: int
    fields: tuple[Field, ...] | None


class Registry:
    def __init__(self, schemas: Iterable[Schema]) -> None:
        self.schemas = list(schemas)

    @classmethod
    def load(cls, schemas_df: DataFrame) -> Registry:
        """Load a registry from a table of ``schema_id``, ``subject``, ``version_no`` and ``schema_json``.

        Record fields may have any Avro type. A malformed schema logs a warning without affecting the
        others. Its ID stays registered, but no frame can be decoded with it.
        """
        rows = schemas_df.limit(MAX_SCHEMAS + 1).collect()
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(
                f"more than {MAX_SCHEMAS} schemas; filter the registry to the subjects in use"
            )
        schemas = []
        for row in rows:
            try:
                fields = parse_fields(row.schema_json)
            except SchemaError as error:
                logger.warning(
                    "schema %s of %s cannot be used: %s",
                    row.schema_id,
                    row.subject,
                    error,
                )
                fields = None
            schemas.append(Schema(row.schema_id, row.subject, row.version_no, fields))
        return cls(schemas)

    @classmethod
    def declared_by(cls, topics: Iterable[Topic]) -> Registry:
        """Build a registry with version 1 of each topic's key and value schemas, derived from its declaration."""
        return cls(
            Schema(
                schema_id,
                f"{topic.name}-{suffix}",
                1,
                tuple(Field(*column) for column in types.items()),
            )
            for topic in topics
            for schema_id, suffix, types in zip(
                topic.schema_ids, ("key", "value"), (topic.key_types, topic.value_types)
            )
        )

    def rows(self) -> list[tuple[int, str, int, str]]:
        """Return declared schemas as rows in the table format that :meth:`load` expects."""
        return [(*schema[:3], _schema_json(schema)) for schema in self.schemas]

    def writer_schema(self, subject: str, types: Mapping[str, str]) -> Schema:
        """Return the subject's latest schema version whose fields exactly match ``types``."""
        matching_schemas = [
            schema
            for schema in self.schemas
            if schema.subject == subject
            and {field.name: field.kind for field in schema.fields or ()} == types
        ]
        if not matching_schemas:
            raise SchemaError(
                f"no registered version of {subject} has the columns {dict(types)}"
            )
        return max(matching_schemas, key=lambda schema: schema.version_no)


def parse_fields(schema_json: str) -> tuple[Field, ...]:
    """Parse and validate an Avro record schema and return its fields."""
    try:
        record, named_types = json.loads(schema_json), {}
    except ValueError as error:
        raise SchemaError(f"not JSON: {error}") from error
    if not isinstance(record, dict) or record.get("type") != "record":
        raise SchemaError("not a record")
    _check_type(record, named_types)
    return tuple(
        _parse_field(field["name"], field["type"], named_types)
        for field in record["fields"]
    )


def _check_type(avro_type: Any, named_types: dict[str, Any]) -> None:
    """Validate a type recursively and add its definitions to ``named_types``. Raise ``SchemaError`` if malformed."""
    if isinstance(avro_type, dict) and isinstance(avro_type.get("name"), str):
        named_types[avro_type["name"].rpartition(".")[2]] = avro_type
    match avro_type:
        case list(child_types):
            pass
        case {"type": "record" | "error", "fields": list(fields)} if all(
            map(_is_field, fields)
        ):
            child_types = [field["type"] for field in fields]
        case (
            {"type": "enum", "symbols": list()}
            | {"type": "fixed", "size": int()}
            | "null"
        ):
            child_types = []
        case (
            {"type": "array", "items": child_type}
            | {"type": "map", "values": child_type}
            | {"type": child_type}
        ):
            child_types = [child_type]
        case str(name) if (
            name in _SPARK_TYPES or name.rpartition(".")[2] in named_types
        ):
            child_types = []
        case _:
            raise SchemaError(f"{avro_type} is no type")
    for child_type in child_types:
        _check_type(child_type, named_types)


def _is_field(field: Any) -> bool:
    return (
        isinstance(field, dict)
        and isinstance(field.get("name"), str)
        and "type" in field
    )


def _parse_field(name: str, avro_type: Any, named_types: Mapping[str, Any]) -> Field:
    null_branch = None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        null_branch = avro_type.index("null")
        avro_type = avro_type[1 - null_branch]
    match avro_type:
        case {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": int(precision),
        } if (
            precision <= 38
        ):
            return Field(
                name, f"decimal({precision},{avro_type.get('scale', 0)})", null_branch
            )
        case {"type": "int", "logicalType": "date"}:
            return Field(name, "date", null_branch)
        case {
            "type": "long",
            "logicalType": str(unit),
        } if unit_micros := _TICK_MICROS.get(unit.removeprefix("local-")):
            return Field(name, "timestamp_ntz", null_branch, unit_micros)
        case {"type": str(primitive)} | str(primitive) if primitive in _SPARK_TYPES:
            return Field(name, _SPARK_TYPES[primitive], null_branch)
    return Field(
        name, NESTED, null_branch, definition=json.dumps([avro_type, named_types])
    )


def _schema_json(schema: Schema) -> str:
    def to_avro_type(field: Field) -> Any:
        if field.kind.startswith("decimal"):
            precision = int(field.kind.removeprefix("decimal(").split(",")[0])
            return {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": precision,
                "scale": field.scale,
            }
        if field.kind not in _AVRO_TYPES:
            raise SchemaError(
                f"Avro messages cannot carry {field.name} of type {field.kind}"
            )
        return _AVRO_TYPES[field.kind]

    fields = [
        {"name": field.name, "type": ["null", to_avro_type(field)], "default": None}
        for field in schema.fields
    ]
    return json.dumps(
        {"type": "record", "name": re.sub(r"\W", "_", schema.subject), "fields": fields}
    )
