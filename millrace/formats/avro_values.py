"""Decode a single Avro value of any type to JSON, for fields that do not support vectorized decoding.

This module runs on executors and imports nothing else from the library.
"""

from __future__ import annotations

import base64
import json
import math
import struct
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

# Escape sequences required in JSON strings, in the order they are applied.
JSON_ESCAPES = {
    "\\": "\\\\",
    '"': '\\"',
    "\b": "\\b",
    "\t": "\\t",
    "\n": "\\n",
    "\f": "\\f",
    "\r": "\\r",
}
JSON_ESCAPES |= {
    chr(code): f"\\u{code:04X}" for code in range(0x20) if chr(code) not in JSON_ESCAPES
}

_ESCAPE_TABLE = str.maketrans(JSON_ESCAPES)
# Only zero-byte items, such as nulls, can outnumber a frame's bytes. An excess over this limit is treated as corrupt.
_MAX_EMPTY_ITEMS = 1 << 20


def to_json_string(value: str | bytes | float) -> str:
    """Serialize a value to JSON. As in Spark, bytes are Base64-encoded and non-finite floats become strings."""
    if isinstance(value, float):
        return json.dumps(value) if math.isfinite(value) else f'"{json.dumps(value)}"'
    text = (
        base64.b64encode(value).decode()
        if isinstance(value, bytes)
        else value.translate(_ESCAPE_TABLE)
    )
    return f'"{text}"'


class AvroValueReader:
    """Reads values from one frame, tracking the offset in ``at``. Raises ``ValueError`` on malformed data."""

    def __init__(self, data: memoryview, named_types: Mapping[str, Any]) -> None:
        self._data = data
        self._named_types = named_types
        self.at = 0
        self._items_left = len(data) + _MAX_EMPTY_ITEMS

    def json(self, avro_type: Any) -> str:
        match avro_type:
            case list(branches):
                return self.json(self._choose(branches))
            case {"type": "record" | "error", "fields": fields}:
                return (
                    "{"
                    + ",".join(
                        f"{to_json_string(field['name'])}:{self.json(field['type'])}"
                        for field in fields
                    )
                    + "}"
                )
            case {"type": "array", "items": item_type}:
                return "[" + ",".join(self.json(item_type) for _ in self._items()) + "]"
            case {"type": "map", "values": value_type}:
                return (
                    "{"
                    + ",".join(
                        f"{self.json('string')}:{self.json(value_type)}"
                        for _ in self._items()
                    )
                    + "}"
                )
            case {"type": "enum", "symbols": symbols}:
                return to_json_string(self._choose(symbols))
            case {"type": "fixed" | "bytes"}:
                raw_bytes = self._take(
                    avro_type["size"] if avro_type["type"] == "fixed" else self._long()
                )
                if avro_type.get("logicalType") != "decimal":
                    return to_json_string(raw_bytes)
                return format(
                    Decimal(
                        f"{int.from_bytes(raw_bytes, signed=True)}E-{avro_type.get('scale', 0)}"
                    ),
                    "f",
                )
            case {"type": inner_type}:
                return self.json(inner_type)
            case "null":
                return "null"
            case "boolean":
                return self._choose(["false", "true"], self._take(1)[0])
            case "int" | "long":
                return str(self._long())
            case "float":
                return to_json_string(*struct.unpack("<f", self._take(4)))
            case "double":
                return to_json_string(*struct.unpack("<d", self._take(8)))
            case "bytes":
                return to_json_string(self._take(self._long()))
            case "string":
                return to_json_string(self._take(self._long()).decode())
        return self.json(self._named_types[avro_type.rpartition(".")[2]])

    def _items(self) -> Iterator[int]:
        """Yield once per item of a block-encoded array or map. A negative count precedes the block size in bytes."""
        while count := self._long():
            if count < 0:
                self._long()
            self._items_left -= abs(count)
            if self._items_left < 0:
                raise ValueError("too many items")
            yield from range(abs(count))

    def _choose(self, choices: list, index: int | None = None) -> Any:
        index = self._long() if index is None else index
        if not 0 <= index < len(choices):
            raise ValueError("no such choice")
        return choices[index]

    def _long(self) -> int:
        bits = 0
        for shift in range(0, 70, 7):
            [byte] = self._take(1)
            bits |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (bits >> 1) ^ -(bits & 1)
        raise ValueError("number too long")

    def _take(self, length: int) -> bytes:
        if not 0 <= length <= len(self._data) - self.at:
            raise ValueError("the record is cut")
        self.at += length
        return bytes(self._data[self.at - length : self.at])
