"""Messages whose key and value are each a *frame*: byte 0, a 4-byte big-endian schema id, one Avro record.

Headers are read and frames are written with built-in functions. Bodies are read in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millrace.formats import avro_records, avro_values
from millrace.formats.avro_records import HEADER_BYTES, Field
from millrace.formats.avro_writer import with_avro_frames
from millrace.formats.codec import merge_field_types
from millrace.formats.registry import Registry
from millrace.functions.columns import with_computed_once
from millrace.functions.times import from_micros
from millrace.schemas import Topic

# The reader travels with the tasks, so executors need no installation of this library.
cloudpickle.register_pickle_by_value(avro_records)
cloudpickle.register_pickle_by_value(avro_values)

_READ_TYPES = {
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "float": FloatType(),
    "string": StringType(),
}


def header_error(frame: str) -> Column:
    """What is wrong with a frame's header: ``'null'``, ``'short'``, ``'bad_magic'`` or null for nothing."""
    return F.expr(f"""CASE WHEN {frame} IS NULL THEN 'null'
                 WHEN length({frame}) < {HEADER_BYTES} THEN 'short'
                 WHEN substring({frame}, 1, 1) != X'00' THEN 'bad_magic' END""")


def frame_schema_id(frame: str) -> Column:
    """The unsigned schema id in a sound header, else null."""
    return F.when(
        header_error(frame).isNull(),
        F.conv(F.hex(F.substring(frame, 2, 4)), 16, 10).cast("bigint"),
    )


class AvroCodec:
    """Reads each frame with its own writer schema and matches fields to declared columns by name."""

    def __init__(self, registry: Registry) -> None:
        self._registry = registry
        self._fields = {
            schema.schema_id: schema.fields
            for schema in registry.schemas
            if schema.fields is not None
        }

    def encode(self, rows: DataFrame, topic: Topic) -> DataFrame:
        key = self._registry.writer_schema(f"{topic.name}-key", topic.key_types)
        value = self._registry.writer_schema(f"{topic.name}-value", topic.value_types)
        return with_avro_frames(rows, msg_key=key, msg_value=value).drop(*topic.columns)

    def decode(self, messages: DataFrame, *topics: Topic) -> DataFrame:
        sides = {
            "key": merge_field_types(topic.key_types for topic in topics),
            "value": merge_field_types(topic.value_types for topic in topics),
        }
        written = {
            side: self._fields_readable_as(types) for side, types in sides.items()
        }
        records = with_computed_once(
            messages,
            **{side: self._record(f"msg_{side}", written[side]) for side in sides},
        )
        return records.withColumns(
            {
                side: _resolve_fields(F.col(side), written[side], sides[side])
                for side in sides
            }
        )

    def as_json(self, frame: str) -> Column:
        """The frame's record as compact JSON with all of its writer's fields; null if it is unreadable."""
        return self._read_bodies(frame, avro_records.read_as_json, StringType())

    def is_readable(self, frame: str) -> Column:
        """Whether the frame has a sound header and a whole record. Bytes behind the record are ignored."""
        return self._read_bodies(frame, avro_records.are_whole, BooleanType())

    def fault_of_unreadable(self, frame: str) -> Column:
        """Why a frame that is known to be unreadable is so: a header fault, ``'unknown_schema'`` or ``'bad_body'``."""
        registered = frame_schema_id(frame).isin(
            [schema.schema_id for schema in self._registry.schemas]
        )
        return F.coalesce(
            header_error(frame), F.when(registered, "bad_body"), F.lit("unknown_schema")
        )

    def _fields_readable_as(self, types: Mapping[str, str]) -> list[Field]:
        """Every form in which a declared column may have been written."""
        declared = [Field(name, kind) for name, kind in types.items()]
        registered = [
            field
            for fields in self._fields.values()
            for field in fields
            if field.name in types
            and _type_family(field.kind) == _type_family(types[field.name])
        ]
        return list(dict.fromkeys(declared + registered))

    def _record(self, frame: str, fields: list[Field]) -> Column:
        struct = StructType(
            [
                StructField(f"f{number}", _read_type(field))
                for number, field in enumerate(fields)
            ]
        )
        return self._read_bodies(
            frame, avro_records.read_structs, struct, fields, to_arrow_type(struct)
        )

    def _read_bodies(
        self, frame: str, reader: Callable[..., pa.Array], result: DataType, *arguments
    ) -> Column:
        schemas = self._fields

        def read_avro(schema_ids: pa.Array, frames: pa.Array) -> pa.Array:
            return reader(schema_ids, frames, schemas, *arguments)

        return F.arrow_udf(read_avro, result)(frame_schema_id(frame), F.col(frame))


def _type_family(kind: str) -> str:
    return {"int": "bigint", "float": "double"}.get(kind, kind.split("(")[0])


def _read_type(field: Field) -> DataType:
    if _type_family(field.kind) == "decimal":
        return DecimalType(38, field.scale)
    return _READ_TYPES.get(field.kind, LongType())


def _cast_to_declared_type(value: Column, field: Field, kind: str) -> Column:
    """Dates and times arrive as counts. A value that its type cannot hold is null."""
    if kind == "timestamp_ntz":
        return from_micros(F.try_multiply(value, F.lit(field.tick_micros)))
    return (
        F.date_from_unix_date(value.try_cast("int"))
        if kind == "date"
        else value.try_cast(kind)
    )


def _resolve_fields(
    record: Column, written: list[Field], types: Mapping[str, str]
) -> Column:
    """The declared columns, each from whichever of its written forms the record has."""

    def column(name: str, kind: str) -> Column:
        forms = (
            (record[f"f{number}"], field)
            for number, field in enumerate(written)
            if field.name == name
        )
        return F.coalesce(
            *(_cast_to_declared_type(*form, kind) for form in forms)
        ).alias(name)

    return F.when(
        record.isNotNull(),
        F.struct(*(column(name, kind) for name, kind in types.items())),
    )
