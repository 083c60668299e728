"""Codec tests using synthetic payloads, many of them deliberately corrupted."""

import json
import random
from decimal import Decimal
from itertools import cycle

import pytest
from pyspark.errors import SparkRuntimeException

from millrace import shop
from millrace.formats.avro_codec import AvroCodec
from millrace.formats.codec import extract_topic_rows
from millrace.formats.json_codec import JsonCodec
from millrace.formats.registry import Registry
from millrace.plans.messages import DECLARED_AVRO
from millrace.schemas import SchemaError
from tests.support.awkward_shop import (
    INVALID_JSON_PAYLOADS,
    EDGE_CASE_JSON_VALUES,
    PRICES,
    TEXTS,
)
from tests.support.session import get_formatted_plan
from tests.support.tables import assert_same_rows, frame, collect_rows
from tests.support.wire import (
    try_cast,
    encode_avro_frame,
    build_avro_schema,
    decode_avro_frame,
    read_json_object,
)

TOPIC = shop.ITEMS_TOPIC
PAYLOADS = "msg_key binary, msg_value binary"
# Integers on both sides of every boundary where the encoded length changes.
BOUNDARY_INTS = [
    None,
    *(bound for bits in range(64) for bound in (2**bits - 1, -(2**bits))),
]
DECIMAL_VALUES = [
    *PRICES,
    *(Decimal(bound).scaleb(-2) for bound in BOUNDARY_INTS[1:67]),
]
ITEMS = list(
    zip(
        BOUNDARY_INTS,
        cycle(DECIMAL_VALUES),
        cycle(TEXTS),
        cycle([None, "y" * 63, "y" * 64, "é" * 9000]),
        BOUNDARY_INTS[::-1],
        BOUNDARY_INTS,
    )
)


def make_registry(spark, *schemas: tuple) -> Registry:
    return Registry.load(frame(spark, shop.REGISTRY_SCHEMAS.ddl, schemas))


def mutate_payload(payload: bytes, alphabet: bytes, count: int) -> list[bytes]:
    """Return every truncation of the payload, plus ``count`` copies with one byte replaced, inserted or removed."""
    rng = random.Random(0)
    positions = rng.choices(range(len(payload)), k=count)
    edits = (
        (pos, bytes(rng.choices(alphabet, k=rng.randrange(2))), rng.randrange(2))
        for pos in positions
    )
    mutated = [
        payload[:pos] + inserted + payload[pos + num_removed :]
        for pos, inserted, num_removed in edits
    ]
    return [payload[:length] for length in range(len(payload))] + mutated


@pytest.mark.parametrize("codec", [DECLARED_AVRO, JsonCodec()], ids=["avro", "json"])
def test_round_trip_preserves_rows(spark, codec):
    messages = codec.encode(frame(spark, TOPIC.ddl, ITEMS), TOPIC)
    assert messages.columns == ["msg_key", "msg_value"]
    assert_same_rows(extract_topic_rows(codec.decode(messages, TOPIC), TOPIC), ITEMS)


def test_avro_uses_minimal_encoding_without_python_udfs(spark):
    messages = DECLARED_AVRO.encode(
        frame(spark, TOPIC.ddl, ITEMS).repartition(2), TOPIC
    )
    assert "Python" not in get_formatted_plan(messages)
    assert_same_rows(
        messages,
        [
            (encode_avro_frame(1, row[:1]), encode_avro_frame(2, row[1:]))
            for row in ITEMS
        ],
    )


def test_corrupt_avro_frame_does_not_affect_other_rows(spark):
    frames = mutate_payload(
        encode_avro_frame(2, [Decimal("-7.05"), "é", None, 2**40, -1]),
        bytes(range(256)),
        1500,
    )
    schemas = {2: build_avro_schema(list(TOPIC.value_types.items()))}
    codec = AvroCodec(make_registry(spark, (2, "items-value", 1, schemas[2])))

    decoded = codec.decode(
        frame(spark, PAYLOADS, [(None, payload) for payload in frames]), TOPIC
    )
    for payload, actual in collect_rows(decoded.select("msg_value", "value")):
        assert actual == extract_declared_fields(
            decode_avro_frame(payload, schemas)
        ), payload


def test_json_decoding_matches_standard_parser_strictness(spark):
    valid_payload = b'{"price":-7.05,"name":"a\\u00e9\\n","x":[1,{"y":null}],"brand_id":12, "tax_status_id":{"z":[true]}}'
    mistyped = [
        f'{{"{name}":{text}}}'.encode()
        for name in TOPIC.value_types
        for text in EDGE_CASE_JSON_VALUES
    ]
    payloads = [
        *INVALID_JSON_PAYLOADS,
        *mistyped,
        *mutate_payload(valid_payload, b'{}[]",:\\ 0.e-n\t', 3000),
    ]

    decoded = JsonCodec().decode(
        frame(spark, PAYLOADS, [(None, payload) for payload in payloads]), TOPIC
    )
    for payload, actual in collect_rows(decoded.select("msg_value", "value")):
        assert actual == extract_declared_fields(read_json_object(payload)), payload


def extract_declared_fields(record: dict | str) -> dict | None:
    if isinstance(record, str):
        return None
    return {
        name: try_cast(record.get(name), dtype)
        for name, dtype in TOPIC.value_types.items()
    }


def test_registered_schema_determines_union_order_and_nullability(spark):
    def make_record_schema(*fields: tuple) -> str:
        return json.dumps(
            {
                "type": "record",
                "fields": [{"name": name, "type": dtype} for name, dtype in fields],
            }
        )

    codec = AvroCodec(
        make_registry(
            spark,
            (30, "brands-key", 1, make_record_schema(("id", "long"))),
            (31, "brands-value", 1, make_record_schema(("name", ["string", "null"]))),
            (
                32,
                "other-value",
                1,
                make_record_schema(("tags", {"type": "array", "items": "string"})),
            ),
        )
    )
    topic = shop.BRANDS_TOPIC
    brands = [(1, "a"), (2, None)]
    messages = codec.encode(frame(spark, topic.ddl, brands), topic)
    assert [(key[5:], value[5:]) for key, value in collect_rows(messages)] == [
        (b"\2", b"\0\2a"),
        (b"\4", b"\2"),
    ]
    assert_same_rows(extract_topic_rows(codec.decode(messages, topic), topic), brands)
    with pytest.raises(SparkRuntimeException, match="id must not be null"):
        codec.encode(frame(spark, topic.ddl, [(None, "a")]), topic).collect()
    with pytest.raises(SchemaError, match="no registered version of items-key"):
        codec.encode(frame(spark, TOPIC.ddl, ITEMS), TOPIC)
