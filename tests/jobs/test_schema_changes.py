"""Tests for how jobs handle schema evolution and schema mismatches in their input."""

import json
import struct

import pytest

from millrace import Mode, shop
from millrace.catalog import CATALOG
from millrace.functions.times import MILLISECOND
from millrace.schemas import SchemaError
from tests.support.expectations import check_job_result
from tests.support.tables import at, frame, collect_rows
from tests.support.wire import encode_avro_frame, encode_avro_long, build_avro_schema


@pytest.mark.parametrize(
    "name",
    [
        "all_items_view",
        "avro_dead_letters",
        "avro_to_json_transcode",
        "cart_state_from_messages",
        "merged_cart_messages",
    ],
)
def test_running_job_reads_newly_registered_schema(feed, awkward, name):
    feed.add(shop.REGISTRY_SCHEMAS, *awkward[shop.REGISTRY_SCHEMAS])
    running_job = CATALOG[name].job(
        feed.job(Mode.CONTINUOUS, trigger_every=100 * MILLISECOND)
    )
    try:
        fields = [("colour", "string"), ("item_id", "bigint"), ("name", "string")]
        feed.add(
            shop.REGISTRY_SCHEMAS, (900, "shared-value", 1, build_avro_schema(fields))
        )
        payload = encode_avro_frame(900, ["red", 5, "kite"])
        feed.add(
            shop.AVRO_MESSAGES,
            *((topic, 0, 0, at(0), None, payload) for topic in ("items", "item_added")),
        )
        running_job.query.processAllAvailable()
    finally:
        running_job.stop()
    check_job_result(name, running_job.result(), feed.inputs)


def test_view_skips_and_transcode_preserves_fields_of_every_avro_type(spark, feed):
    node_schema = {
        "type": "record",
        "name": "node",
        "fields": [{"name": "next", "type": ["null", "shop.node"]}],
    }
    # Field name -> (Avro type, encoded bytes, expected JSON).
    fields = {
        "new": (["null", "boolean"], b"\2\1", "true"),
        "weight": ("double", struct.pack("<d", 1.5), "1.5"),
        "ratio": ("float", struct.pack("<f", float("nan")), '"NaN"'),
        "photo": (["bytes", "null"], b"\0\4\xff\0", '"/wA="'),
        "seen": (
            {"type": "long", "logicalType": "timestamp-millis"},
            encode_avro_long(1234),
            "1234",
        ),
        "tags": ({"type": "array", "items": "string"}, b"\2\2a\1\4\2b\0", '["a","b"]'),
        "stock": (
            {"type": "map", "values": ["int", "string", "null"]},
            b"\2\2k\0\6\0",
            '{"k":3}',
        ),
        "size": ({"type": "enum", "name": "size", "symbols": ["S", "L"]}, b"\2", '"L"'),
        "code": ({"type": "fixed", "name": "code", "size": 3}, b"abc", '"YWJj"'),
        "chain": (node_schema, b"\2\0", '{"next":{"next":null}}'),
        "name": ("string", b"\10kite", '"kite"'),
    }
    schema = {
        "type": "record",
        "fields": [
            {"name": name, "type": avro_type}
            for name, (avro_type, _, _) in fields.items()
        ],
    }
    feed.add(
        shop.REGISTRY_SCHEMAS,
        (900, "items-value", 1, json.dumps(schema)),
        (901, "items-value", 2, "{cut off"),
    )
    valid_payload = encode_avro_frame(900, []) + b"".join(
        encoded for _, encoded, _ in fields.values()
    )
    payloads = [
        valid_payload,
        encode_avro_frame(901, []),
        *(valid_payload[:length] for length in range(5, len(valid_payload))),
    ]
    feed.add(
        shop.AVRO_MESSAGES,
        *(
            ("items", 0, offset, at(0), None, payload)
            for offset, payload in enumerate(payloads)
        ),
    )

    def run_query(name: str, *columns: str) -> list[tuple]:
        return collect_rows(
            CATALOG[name].query(spark, str(feed.inputs)).select(*columns)
        )

    assert run_query("all_items_view", "msg_offset", "name") == [(0, "kite")]
    expected_json = (
        "{"
        + ",".join(
            f'"{name}":{json_value}' for name, (_, _, json_value) in fields.items()
        )
        + "}"
    )
    assert run_query("avro_to_json_transcode", "value_json") == [(expected_json,)]
    assert run_query("avro_dead_letters", "reason") == [("bad_body",)] * (
        len(payloads) - 1
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("items_topic_publish", shop.ALL_ITEMS),
        ("items_json_publish", shop.ALL_ITEMS),
        ("split_streams_publish", shop.UNENRICHED_ITEMS),
    ],
)
def test_publishes_nothing_when_source_column_is_missing(spark, feed, name, table):
    items_df = frame(
        spark, table.ddl, [(1, 1, None, "kite", None, 1, 1, at(0))]
    ).withColumnRenamed("price", "cost")
    items_df.write.parquet(f"{feed.inputs}/{table.name}.parquet", mode="append")
    with pytest.raises(SchemaError, match="price is missing"):
        CATALOG[name].job(feed.job())
    assert not feed.target.exists()
