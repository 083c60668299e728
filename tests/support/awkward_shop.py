"""A small synthetic shop dataset covering the edge cases the schemas allow.

It includes hot keys, large groups of duplicate rows, nulls, ties, timestamps on and one microsecond
either side of every kind of boundary, and deliberately corrupted payloads.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from millrace import shop
from millrace.plans.topics.own_tables import EVENTS
from millrace.schemas import Topic
from tests.support.tables import Tables, at
from tests.support.wire import encode_avro_frame, build_avro_schema, encode_json_record

TEXTS = [
    "mug",
    "Mug",
    "mug ",
    "",
    None,
    'a "b", c\\d',
    "tab\tline\n\x01\x1f",
    "café",
    "café",
    "🪁",
    "ｚ",
    "x" * 300,
]
PRICES = [
    None,
    *map(
        Decimal,
        "0.00 1.27 1.28 -1.28 -1.29 19.99 327.68 99999999.99 -99999999.99".split(),
    ),
]
TAX_RATES = [None, *map(Decimal, "0.00 0.05 0.10 0.19 -0.50 9.99".split())]
IDS = [1, 1, 1, 1, 2, 3, 4, 5, 64, -65, 2**63 - 1, -(2**63), None]
ITEM_SCHEMA_VERSIONS = {
    140: [
        ("price", "decimal(10,2)"),
        ("name", "string"),
        ("brand_id", "bigint"),
        ("tax_status_id", "bigint"),
    ],
    2**31
    + 5: [
        ("name", "string"),
        ("barcode", "string"),
        ("brand_id", "bigint"),
        ("price", "decimal(10,2)"),
    ],
}
CSV_LINES = [
    "id,price,name,description,brand_id,tax_status_id",
    "",
    "   ",
    "# comment",
    " # no comment",
    '1,19.99,"Mug","Big, ""blue""",7,31',
    " 2 , 1.005 , spaced ,back\\slash,+7,-031",
    '3,-1.005,"",,"",""',
    '"4","5","""",",",6,7',
    "5,99999999.995,a,b,9223372036854775807,9223372036854775808",
    "6,99999999.994,a,b,-9223372036854775808,0000000000000000000000001",
    "7.0,1e2,a,b,0x10,١",
    "8,.5,a,b,1,1",
    "9,5.,a,b,1,1",
    "10, ,a,b,\t1,1",
    '11,"7,45",a,b,1,1',
    "12,1,a",
    "13,1,a,b,1,1,",
    '14,1,"open,b,1,1',
    '15,1,in"side,b,1,1',
    '16,1,"closed"early,b,1,1',
    '17,1, "padded",b,1,1',
    '18,1,a,b,1,1,"late',
    ",,,,,",
    '19,0.004999999999999999999999999999999999999999999,a,"'
    + 'long "" ' * 5000
    + '",1,1',
]
INVALID_JSON_PAYLOADS = [
    *(
        b"",
        b" ",
        b"null",
        b"42",
        b"[1]",
        b'[{"id":1}]',
        b"{'id':1}",
        b'{"id":1,}',
        b'{"id":NaN}',
        b'{"id":01}',
    ),
    *(
        b'{"id":1} x',
        b'{"id":1}{"id":2}',
        b'{"id":1},{"id":2}',
        b'{"id":1}]',
        b'{"name":"\xff"}',
        b'{"name":"a\tb"}',
    ),
]
EDGE_CASE_JSON_VALUES = [
    *(
        '"7"',
        "1.5",
        "1.0",
        "1e0",
        "true",
        "[1]",
        '{"id":1,"id":2}',
        "9223372036854775808",
        "1.005",
        "-1.005",
    ),
    *("99999999.995", "1e400", "12e-1", '"\\u00e9\\ud83e\\ude81"'),
]


def generate_edge_case_tables(seed: int) -> Tables:
    draw = random.Random(seed)
    registry = _registry()
    json_messages = _generate_messages(draw, _generate_json_payloads)
    tables = {
        shop.PAGEVIEWS: _pageviews(draw),
        shop.ITEM_ADDED: _generate_cart_deltas(draw, 450) + [(1234, 1, at(600))] * 150,
        shop.ITEM_REMOVED: _generate_cart_deltas(draw, 250) + [(1234, 1, at(600))] * 60,
        shop.ALL_ITEMS: _generate_revisions(draw, shop.ITEMS_TOPIC, 200),
        shop.UNENRICHED_ITEMS: _generate_revisions(
            draw, shop.UNENRICHED_ITEMS_TOPIC, 200
        ),
        shop.BRANDS: _generate_revisions(draw, shop.BRANDS_TOPIC, 60),
        shop.TAX_STATUS: _generate_revisions(draw, shop.TAX_STATUS_TOPIC, 60),
        shop.ITEM_CSV_LINES: [
            (name, line_no, text)
            for name in ("a.csv", "b.csv")
            for line_no, text in enumerate(CSV_LINES, 1)
        ],
        shop.AVRO_MESSAGES: _generate_messages(draw, _generate_avro_payloads),
        shop.JSON_MESSAGES: [
            *json_messages,
            ("Items", 0, 0, at(0), b'{"id":1}', b"{}"),
        ],
        shop.OFFSET_COMMITS: [
            (
                draw.choice("aAb"),
                topic,
                partition,
                offset + draw.choice([0, 1, 2, 999]),
                at(draw.randrange(3)),
            )
            for topic, partition, offset, *_ in draw.sample(json_messages, 50)
        ],
        shop.REGISTRY_SCHEMAS: registry,
        EVENTS: _generate_events(draw),
    }
    tables[shop.OFFSET_COMMITS] += [
        ("cart_service", *commit[1:]) for commit in tables[shop.OFFSET_COMMITS]
    ]
    return tables


def _generate_events(draw: random.Random) -> list[tuple]:
    values = [None, 0.0, -0.0, 0.1, 1e-300, 1.7976931348623157e308, float("-inf")]
    timestamps = [
        None,
        datetime(1901, 2, 3, 4, 5, 6, 7),
        *(_generate_timestamp(draw) for _ in range(9)),
    ]
    events = [
        (
            draw.choice(IDS),
            draw.choice(timestamps),
            user,
            draw.choice(TEXTS),
            draw.choice(values),
            draw.choice(TEXTS),
        )
        for user in [*IDS * 9, *range(200)]
    ]
    return events + events[:20]


def _generate_timestamp(draw: random.Random) -> datetime:
    minutes = draw.choice([0, 1, 2, 10, 11, 21, 40, 59, 60, 70, 100, 131])
    seconds = draw.choice([0, 0, 0, 0.5, 1, 5, 10, 15, 59])
    return at(60 * minutes + seconds) + timedelta(
        microseconds=draw.choice([0, 0, 0, 1, -1])
    )


def _pageviews(draw: random.Random) -> list[tuple]:
    views = []
    for _ in range(900):
        ts = _generate_timestamp(draw)
        arrival = ts + timedelta(
            seconds=draw.choice([0, 1, 1, 2, 5, 5, 6, 60, 400, -0.0005])
        )
        user = draw.choice(
            ["guest"] * 8 + ["Guest", "", None] + [f"user_{i}" for i in range(9)]
        )
        browser = draw.choice(
            ["chrome", "chrome", "safari", "safari", "Safari", "", None]
        )
        views.append(
            (
                draw.choice(TEXTS + ["mug"] * 4),
                user,
                browser,
                ts if draw.random() > 0.03 else None,
                arrival,
            )
        )
    return views + views[:30] + [("mug", "guest", "chrome", at(60), at(61))] * 300


def _generate_cart_deltas(draw: random.Random, count: int) -> list[tuple]:
    cart_ids = [1234] * 20 + [None, -5, *range(1, 36)]
    return [
        (
            draw.choice(cart_ids),
            draw.choice([*IDS, draw.randrange(100, 130)]),
            _generate_timestamp(draw),
        )
        for _ in range(count)
    ]


def _record(draw: random.Random, topic: Topic) -> dict:
    values_by_type = {
        "bigint": IDS,
        "string": TEXTS,
        "decimal(10,2)": PRICES,
        "decimal(3,2)": TAX_RATES,
    }
    return {
        name: draw.choice(values_by_type[dtype]) for name, dtype in topic.types.items()
    }


def _generate_revisions(draw: random.Random, topic: Topic, count: int) -> list[tuple]:
    rows = [
        (*_record(draw, topic).values(), _generate_timestamp(draw))
        for _ in range(count)
    ]
    rows += [(draw.randrange(100, 120), *row[1:]) for row in rows[: count // 5]] + rows[
        : count // 10
    ]
    return [
        (msg_id, *row)
        for msg_id, row in zip(draw.sample(range(10_000), len(rows)), rows)
    ]


def _registry() -> list[tuple]:
    first_versions = [
        (schema_id, f"{topic.name}-{side}", 1, build_avro_schema(list(types.items())))
        for topic in shop.TOPICS
        for schema_id, side, types in zip(
            topic.schema_ids, ("key", "value"), (topic.key_types, topic.value_types)
        )
    ]
    later_versions = enumerate(ITEM_SCHEMA_VERSIONS.items(), 2)
    return first_versions + [
        (schema_id, "items-value", version, build_avro_schema(fields))
        for version, (schema_id, fields) in later_versions
    ]


def _generate_messages(draw: random.Random, generate_payloads) -> list[tuple]:
    messages, offset = [], 50
    for topic in shop.SOURCE_TOPICS * 120:
        offset += draw.choice([0, 0, 0, 1])
        key, value = (
            payload if draw.random() > 0.05 else None
            for payload in generate_payloads(draw, topic)
        )
        messages.append(
            (
                topic.name,
                draw.choice([0, 0, 0, 1, 2]),
                offset,
                _generate_timestamp(draw),
                key,
                value,
            )
        )
    unique_messages = list({message[:3]: message for message in messages}.values())
    return unique_messages + unique_messages[::9] + unique_messages[:1] * 200


def _generate_avro_payloads(draw: random.Random, topic: Topic) -> list[bytes]:
    record = _record(draw, topic)
    versions = {topic.schema_ids[1]: list(topic.value_types.items())}
    value_schema_id, fields = draw.choice(
        list(
            (versions | (ITEM_SCHEMA_VERSIONS if topic.name == "items" else {})).items()
        )
    )
    frames = (
        encode_avro_frame(
            topic.schema_ids[0], [record[name] for name in topic.message_key]
        ),
        encode_avro_frame(
            value_schema_id, [record.get(name, "extra") for name, _ in fields]
        ),
    )
    return [
        frame if draw.random() > 0.15 else _corrupt_frame(draw, frame)
        for frame in frames
    ]


def _corrupt_frame(draw: random.Random, frame: bytes) -> bytes:
    return draw.choice(
        [
            frame[: draw.randrange(len(frame))],
            frame[:-1],
            frame + b"trailing bytes",
            b"plain text",
            b"\0\xff\xff\xff\xff" + frame[5:],
            frame[:5] + draw.choice([b"\1", b"\4"]) + frame[6:],
            frame[:5] + b"\2" + b"\xff" * 12,
        ]
    )


def _generate_json_payloads(draw: random.Random, topic: Topic) -> list[bytes]:
    record = _record(draw, topic)

    def generate_payload(fields: list[str]) -> bytes:
        text = encode_json_record(
            {name: record[name] for name in draw.sample(fields, len(fields))}
        )
        edge_cases = [
            draw.choice(INVALID_JSON_PAYLOADS),
            text.encode()[: draw.randrange(len(text))],
            f' {text[:-1]}, "more": {{"{fields[0]}": 0}}, "{fields[0].upper()}": 0 }}\n'.encode(),
            *[
                f'{{"{draw.choice(fields)}":{draw.choice(EDGE_CASE_JSON_VALUES)}}}'.encode()
            ]
            * 2,
        ]
        return text.encode() if draw.random() > 0.25 else draw.choice(edge_cases)

    return [
        generate_payload(list(topic.key_types)),
        generate_payload(list(topic.value_types)),
    ]
