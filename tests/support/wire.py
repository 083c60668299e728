"""Unoptimized reference implementations of Avro and JSON serialization, used to verify the library's codecs."""

import json
from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal
from io import BytesIO

Fields = Sequence[tuple[str, str]]


def build_avro_schema(fields: Fields) -> str:
    def to_avro_type(data_type: str) -> str | dict:
        if data_type.startswith("decimal"):
            precision, scale = map(int, data_type[8:-1].split(","))
            return {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": precision,
                "scale": scale,
            }
        return "long" if data_type == "bigint" else data_type

    avro_fields = [
        {"name": name, "type": ["null", to_avro_type(data_type)]}
        for name, data_type in fields
    ]
    return json.dumps({"type": "record", "name": "row", "fields": avro_fields})


def encode_avro_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    groups = [
        zigzag >> shift & 127 for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group + 128 for group in groups[:-1]] + groups[-1:])


def encode_avro_frame(schema_id: int, values: Sequence) -> bytes:
    frame = b"\0" + schema_id.to_bytes(4)
    for value in values:
        if value is None:
            frame += b"\0"
        elif isinstance(value, int):
            frame += b"\2" + encode_avro_long(value)
        else:
            body = (
                value.encode()
                if isinstance(value, str)
                else _encode_twos_complement(int(value * 100))
            )
            frame += b"\2" + encode_avro_long(len(body)) + body
    return frame


def _encode_twos_complement(number: int) -> bytes:
    length = next(
        size for size in range(1, 17) if -(256**size) // 2 <= number < 256**size // 2
    )
    return number.to_bytes(length, signed=True)


def decode_avro_frame(frame: bytes, schemas: Mapping[int, str]) -> dict | str:
    """Return the decoded record, or an error code if the frame cannot be decoded."""
    if len(frame) < 5:
        return "short"
    if frame[0]:
        return "bad_magic"
    if (schema := schemas.get(int.from_bytes(frame[1:5]))) is None:
        return "unknown_schema"
    body = BytesIO(frame[5:])
    try:
        return {
            field["name"]: _read_field(body, field["type"])
            for field in json.loads(schema)["fields"]
        }
    except ValueError:
        return "bad_body"


def _read_field(body: BytesIO, union: list) -> int | str | Decimal | None:
    branch = _read_long(body)
    if branch not in (0, 1):
        raise ValueError("no such branch")
    if union[branch] in ("null", "long"):
        return _read_long(body) if union[branch] == "long" else None
    content = _read_exactly(body, _read_long(body))
    return (
        content.decode()
        if union[branch] == "string"
        else Decimal(int.from_bytes(content, signed=True)).scaleb(-2)
    )


def _read_long(body: BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        [byte] = _read_exactly(body, 1)
        zigzag = (zigzag | (byte & 127) << shift) % 2**64
        if byte < 128:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("number too long")


def _read_exactly(body: BytesIO, length: int) -> bytes:
    if length < 0 or len(content := body.read(length)) < length:
        raise ValueError("record is cut")
    return content


def encode_json_record(record: Mapping) -> str:
    def escape(character: str) -> str:
        escaped = json.dumps(character, ensure_ascii=False)[1:-1]
        return f"\\u{ord(character):04X}" if escaped.startswith("\\u") else escaped

    def encode_value(value: object) -> str:
        if isinstance(value, str):
            return '"' + "".join(map(escape, value)) + '"'
        return "null" if value is None else str(value)

    return (
        "{"
        + ",".join(f'"{name}":{encode_value(value)}' for name, value in record.items())
        + "}"
    )


def read_json_object(payload: bytes) -> dict | str:
    """Return the parsed JSON object, or an error code if the payload is invalid or not an object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode(), parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return "invalid"
    return parsed if isinstance(parsed, dict) else "no object"


def try_cast(value: object, data_type: str) -> object:
    """Cast ``value`` to ``data_type``, returning None on a type mismatch or overflow."""
    if data_type == "string":
        return value if isinstance(value, str) else None
    if data_type == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    limit = 10 ** (int(data_type[8:-3]) - 2)
    if type(value) not in (int, Decimal) or abs(value) >= limit:
        return None
    rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None
