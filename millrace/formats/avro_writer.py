"""Writing rows as Avro frames with built-in functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.formats.avro_records import Field
from millrace.formats.registry import Schema


class _FloatSpec(NamedTuple):
    """A floating-point type's width, and the Java method for its bits, since SQL has no function for them."""

    bits: int
    method: str


_FLOAT_SPECS = {
    "float": _FloatSpec(32, "'java.lang.Float', 'floatToRawIntBits'"),
    "double": _FloatSpec(64, "'java.lang.Double', 'doubleToRawLongBits'"),
}
_EPOCH_OFFSET_SQL = {
    "date": "unix_date({})",
    "timestamp_ntz": "({} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MICROSECOND",
}


def with_avro_frames(rows: DataFrame, **schemas: Schema) -> DataFrame:
    """Add a binary column per schema: byte 0, the schema's id, then the row's columns as a record of that schema."""
    fields = [field for schema in schemas.values() for field in schema.fields]
    # A field's number is used many times, so it is computed in a projection of its own.
    numbers = {
        _number_column(field): F.expr(f"coalesce({_number_sql(field)}, 0L)")
        for field in fields
    }
    frames = {name: F.expr(_frame_sql(schema)) for name, schema in schemas.items()}
    return rows.withColumns(numbers).withColumns(frames).drop(*numbers)


def _number_column(field: Field) -> str:
    return f"_number_of_{field.name}"


def _number_sql(field: Field) -> str:
    """A decimal's unscaled value, a floating-point number's bits, or else the zigzag form of a count or a length."""
    column = f"`{field.name}`"
    if field.kind.startswith("decimal"):
        return f"bigint({column} * {10**field.scale})"
    if field.kind in ("string", "binary"):
        return f"2L * octet_length({column})"
    if field.kind in _FLOAT_SPECS:
        return f"bigint(reflect({_FLOAT_SPECS[field.kind].method}, coalesce({column}, {field.kind}(0))))"
    count = _EPOCH_OFFSET_SQL.get(field.kind, "{}").format(column)
    return f"shiftleft(bigint({count}), 1) ^ shiftright(bigint({count}), 63)"


def _frame_sql(schema: Schema) -> str:
    header = f"X'00{schema.schema_id:08X}'"
    return f"concat({', '.join([header, *map(_field_sql, schema.fields)])})"


def _field_sql(field: Field) -> str:
    column = f"`{field.name}`"
    number = f"`{_number_column(field)}`"
    if field.kind.startswith("decimal"):
        body = _twos_complement_sql(number)
    elif field.kind in ("string", "binary"):
        body = f"{_short_varint_sql(number)}, binary({column})"
    elif field.kind in _FLOAT_SPECS:
        lowest_first = range(0, _FLOAT_SPECS[field.kind].bits, 8)
        body = ", ".join(
            f"unhex(hex(shiftright({number}, {bit}) & 255))" for bit in lowest_first
        )
    elif field.kind == "boolean":
        body = f"IF({column}, X'01', X'00')"
    else:
        body = _varint_sql(number)
    if field.null_branch is None:
        return f"IF({column} IS NULL, raise_error('{field.name} must not be null'), concat({body}))"
    null, filled = ("X'00'", "X'02'") if field.null_branch == 0 else ("X'02'", "X'00'")
    return f"IF({column} IS NULL, {null}, concat({filled}, {body}))"


def _varint_sql(bits: str) -> str:
    """Seven bits per byte from the low end, with the top bit set while more bytes follow.

    Numbers of over 35 bits are rare and take an interpreted loop. That also keeps the frame out of
    whole-stage code generation, where a wide record makes one method too large for the JVM to compile.
    """
    rest = f"shiftrightunsigned({bits}, shift)"
    byte = (
        f"unhex(hex(IF(shiftrightunsigned({rest}, 7) = 0, {rest}, {rest} & 127 | 128)))"
    )
    loop = f"aggregate(sequence(0, length(bin({bits})) - 1, 7), X'', (head, shift) -> concat(head, {byte}))"
    return f"IF(shiftrightunsigned({bits}, 35) = 0, {_short_varint_sql(bits)}, {loop})"


def _short_varint_sql(bits: str) -> str:
    """The same for at most 35 bits: lay out five bytes in a number, drop the unused ones, clear the last top bit."""
    places = (
        f"shiftleft(shiftright({bits}, {7 * place}) & 127 | 128, {32 - 8 * place})"
        for place in range(5)
    )
    unused_bytes = f"int((35 - length(bin({bits}))) div 7)"
    return f"unhex(hex(shiftright({' | '.join(places)}, 8 * {unused_bytes}) ^ 128))"


def _twos_complement_sql(unscaled: str) -> str:
    """The length, then the shortest big-endian two's complement."""
    length = f"int(length(bin({unscaled} ^ shiftright({unscaled}, 63))) div 8 + 1)"
    return f"unhex(hex(2 * {length})), substring(unhex(lpad(hex({unscaled}), 16, '0')), -{length})"
