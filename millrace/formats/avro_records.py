"""Vectorized Avro decoding for a batch of frames, one field at a time across all rows.

Spark's ``from_avro`` requires a package that is not bundled with PySpark and accepts only one writer schema,
while a topic can contain several. This module runs on executors, as does ``avro_values``, its only internal import.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.formats.avro_values import JSON_ESCAPES, AvroValueReader, to_json_string

HEADER_BYTES = 5
# Type marker for fields with no supported column type, such as arrays. These are decoded as JSON strings.
NESTED = "nested"
_FIXED_WIDTH = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}


class Field(NamedTuple):
    """An Avro record field. ``kind`` is a Spark type; ``null_branch`` is the union index of null, if nullable.

    ``tick_micros`` is the timestamp unit in microseconds. For nested fields, ``definition`` holds the Avro type and
    the schema's named types as JSON.
    """

    name: str
    kind: str
    null_branch: int | None = 0
    tick_micros: int = 1
    definition: str | None = None

    @property
    def scale(self) -> int:
        return int(self.kind.rstrip(")").split(",")[1])


class _Cursor:
    """Tracks a read offset per frame. A failed read clears the ``whole`` validity flag for that frame only."""

    def __init__(self, frames: pa.Array) -> None:
        frames = frames.cast(pa.large_binary())
        _, offsets, self._buffer = frames.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            frames.offset : frames.offset + len(frames) + 1
        ]
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self._at = bounds[:-1] + HEADER_BYTES
        self._end = bounds[1:]
        self.whole = np.ones(len(frames), bool)

    def read(self, field: Field) -> pa.Array:
        has_value = self.whole.copy()
        if field.null_branch is not None:
            branch = self._longs(has_value)
            self.whole &= (branch == 0) | (branch == 1)
            has_value = self.whole & (branch != field.null_branch)
        if field.kind == "string":
            return self._strings(has_value)
        if field.kind == "binary":
            return self._binaries(has_value)
        if field.kind in _FIXED_WIDTH:
            return self._fixed_width(has_value, field.kind)
        if field.kind == NESTED:
            return self._nested(has_value, field.definition)
        if field.kind.startswith("decimal"):
            return self._decimals(has_value, field.scale)
        return pa.array(self._longs(has_value), mask=~has_value)

    def _longs(self, wanted: np.ndarray) -> np.ndarray:
        """Decode zigzag varints of up to ten bytes, with seven data bits per byte."""
        bits = np.zeros(len(wanted), np.uint64)
        rows = np.flatnonzero(wanted)
        for shift in range(0, 70, 7):
            is_truncated = self._at[rows] >= self._end[rows]
            self.whole[rows[is_truncated]] = False
            rows = rows[~is_truncated]
            byte = self._bytes[self._at[rows]]
            self._at[rows] += 1
            bits[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            rows = rows[byte >= 0x80]
        self.whole[rows] = False
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def _spans(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance past length-prefixed byte strings and return their start offsets and lengths."""
        lengths = self._longs(wanted)
        self.whole &= (lengths >= 0) & (lengths <= self._end - self._at)
        lengths[~self.whole] = 0
        self._at += lengths
        return self._at - lengths, lengths

    def _binaries(self, wanted: np.ndarray) -> pa.Array:
        starts, lengths = self._spans(wanted)
        # View the buffer as alternating value and gap segments, then take only the values.
        offsets = pa.py_buffer(np.column_stack([starts, starts + lengths]).ravel())
        segments = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts) - 1, [None, offsets, self._buffer]
        )
        return segments.take(
            pa.array(np.arange(0, 2 * len(starts), 2), mask=~wanted)
        ).cast(pa.binary())

    def _strings(self, wanted: np.ndarray) -> pa.Array:
        binary_values = self._binaries(wanted)
        try:
            return binary_values.cast(pa.string())
        except pa.ArrowInvalid:
            byte_strings = binary_values.fill_null(b"").to_pylist()
            self.whole &= [
                raw.decode(errors="ignore").encode() == raw for raw in byte_strings
            ]
            return pc.if_else(self.whole, binary_values, None).cast(pa.string())

    def _fixed_width(self, wanted: np.ndarray, kind: str) -> pa.Array:
        width = _FIXED_WIDTH[kind].itemsize
        byte_offsets = np.minimum(
            self._at[:, None] + np.arange(width), len(self._bytes) - 1
        )
        values = self._bytes[byte_offsets].view(_FIXED_WIDTH[kind]).ravel()
        self.whole &= ~wanted | (self._at + width <= self._end) & (
            (values <= 1) | (kind != "boolean")
        )
        self._at += width * (wanted & self.whole)
        return pa.array(values == 1 if kind == "boolean" else values, mask=~wanted)

    def _nested(self, wanted: np.ndarray, definition: str) -> pa.Array:
        avro_type, named_types = json.loads(definition)
        json_strings = [None] * len(wanted)
        for row in np.flatnonzero(wanted):
            reader = AvroValueReader(
                self._bytes[self._at[row] : self._end[row]].data, named_types
            )
            try:
                json_strings[row] = reader.json(avro_type)
            except (ValueError, RecursionError):
                self.whole[row] = False
            self._at[row] += reader.at
        return pa.array(json_strings, pa.string())

    def _decimals(self, wanted: np.ndarray, scale: int) -> pa.Array:
        """Sign-extend big-endian two's complement to little-endian decimal128. Values over 16 bytes become null."""
        starts, lengths = self._spans(wanted)
        is_negative = (lengths > 0) & (
            self._bytes[np.minimum(starts, len(self._bytes) - 1)] >= 0x80
        )
        decimal_bytes = np.repeat(
            np.where(is_negative, 0xFF, 0).astype(np.uint8)[:, None], 16, axis=1
        )
        for byte_index in range(min(16, lengths.max())):
            rows = np.flatnonzero(lengths > byte_index)
            decimal_bytes[rows, byte_index] = self._bytes[
                starts[rows] + lengths[rows] - 1 - byte_index
            ]
        validity_bitmap = pa.array(wanted & (lengths <= 16)).buffers()[1]
        return pa.Array.from_buffers(
            pa.decimal128(38, scale),
            len(starts),
            [validity_bitmap, pa.py_buffer(decimal_bytes)],
        )


def _decode_records(
    schema_ids: pa.Array, frames: pa.Array, schemas: Mapping[int, Sequence[Field]]
) -> Iterator[tuple[np.ndarray, dict[Field, pa.Array]]]:
    """Yield the row indices and decoded columns of the valid records for each writer schema in the batch."""
    ids = schema_ids.fill_null(-1).to_numpy()
    for schema_id in schemas.keys() & set(np.unique(ids).tolist()):
        indices = np.flatnonzero(ids == schema_id)
        cursor = _Cursor(frames.take(indices))
        columns = {field: cursor.read(field) for field in schemas[schema_id]}
        yield indices[cursor.whole], {
            field: column.filter(cursor.whole) for field, column in columns.items()
        }


def _scatter(
    chunks: list[tuple[np.ndarray, pa.Array]], count: int, kind: pa.DataType
) -> pa.Array:
    """Build an array of length ``count`` with each chunk's values at its row indices and nulls elsewhere."""
    if not chunks:
        return pa.nulls(count, kind)
    target_indices = np.concatenate([indices for indices, _ in chunks])
    source_indices = np.full(count, -1)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays([values for _, values in chunks]).take(
        pa.array(source_indices, mask=source_indices < 0)
    )


def read_structs(
    schema_ids: pa.Array,
    frames: pa.Array,
    schemas: Mapping[int, Sequence[Field]],
    wanted: Sequence[Field],
    kind: pa.StructType,
) -> pa.Array:
    """Decode the ``wanted`` fields into structs. Invalid frames and fields missing from the writer schema are null."""
    chunks = []
    for indices, columns in _decode_records(schema_ids, frames, schemas):
        children = [
            columns.get(field, pa.nulls(len(indices), arrow_field.type))
            for field, arrow_field in zip(wanted, kind)
        ]
        chunks.append(
            (indices, pa.StructArray.from_arrays(children, fields=list(kind)))
        )
    return _scatter(chunks, len(frames), kind)


def read_as_json(
    schema_ids: pa.Array, frames: pa.Array, schemas: Mapping[int, Sequence[Field]]
) -> pa.Array:
    """Decode each record to compact JSON with fields in writer schema order. Invalid frames are null."""
    chunks = []
    for indices, columns in _decode_records(schema_ids, frames, schemas):
        fragments = [pa.repeat("{", len(indices))]
        for field_index, (field, column) in enumerate(columns.items()):
            fragments += [
                f'{"," if field_index else ""}"{field.name}":',
                _json_values(column, field.kind).fill_null("null"),
            ]
        chunks.append((indices, pc.binary_join_element_wise(*fragments, "}", "")))
    return _scatter(chunks, len(frames), pa.string())


def are_whole(
    schema_ids: pa.Array, frames: pa.Array, schemas: Mapping[int, Sequence[Field]]
) -> pa.Array:
    """Check whether each frame's payload starts with a complete, valid record for its writer schema."""
    is_valid = np.zeros(len(frames), bool)
    for indices, _ in _decode_records(schema_ids, frames, schemas):
        is_valid[indices] = True
    return pa.array(is_valid)


def _json_values(column: pa.Array, kind: str) -> pa.Array:
    if kind in ("binary", "float", "double"):
        return pa.array(
            [
                None if value is None else to_json_string(value)
                for value in column.to_pylist()
            ],
            pa.string(),
        )
    return _json_strings(column) if kind == "string" else column.cast(pa.string())


def _json_strings(texts: pa.Array) -> pa.Array:
    needs_escaping = pc.match_substring_regex(texts, r'["\\\x00-\x1f]').fill_null(False)
    escaped = texts.filter(needs_escaping)
    for character, escape in JSON_ESCAPES.items():
        escaped = pc.replace_substring(escaped, character, escape)
    return pc.binary_join_element_wise(
        '"', pc.replace_with_mask(texts, needs_escaping, escaped), '"', ""
    )
