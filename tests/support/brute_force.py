"""Row-by-row reference implementations for queries that SQL cannot express, each named after its query."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from itertools import combinations, pairwise

from millrace import shop
from millrace.schemas import Table, Topic
from tests.support.tables import Tables
from tests.support.wire import (
    try_cast,
    encode_avro_frame,
    encode_json_record,
    decode_avro_frame,
    read_json_object,
)

MINUTE = timedelta(minutes=1)


def _encode_hex_frames(topic: Topic, row: tuple) -> tuple[str, str]:
    key_schema_id, value_schema_id = topic.schema_ids
    return (
        encode_avro_frame(key_schema_id, row[:1]).hex().upper(),
        encode_avro_frame(value_schema_id, row[1:]).hex().upper(),
    )


def _encode_messages(tables: Tables, *sources: Table) -> Iterator[tuple]:
    for table in sources:
        topic = shop.TOPIC_OF_TABLE[table]
        for row in tables[table]:
            yield topic.name, *_encode_hex_frames(
                topic, row[table.columns.index(topic.columns[0]) : -1]
            )


def _make_avro_reader(tables: Tables) -> Callable[[bytes], dict | str]:
    schemas = {
        schema_id: schema for schema_id, _, _, schema in tables[shop.REGISTRY_SCHEMAS]
    }
    return lambda frame: decode_avro_frame(frame, schemas)


def _decode_messages(
    tables: Tables, message_table: Table, topic: Topic
) -> Iterator[tuple]:
    """Yield the partition, offset, topic columns and timestamp of each distinct, decodable message."""
    decode = (
        read_json_object
        if message_table == shop.JSON_MESSAGES
        else _make_avro_reader(tables)
    )
    for topic_name, partition, offset, ts, key, value in set(tables[message_table]):
        if topic_name == topic.name and value is not None:
            sides = [
                ({} if key is None else decode(key), topic.key_types),
                (decode(value), topic.value_types),
            ]
            if all(isinstance(record, dict) for record, _ in sides):
                fields = [
                    try_cast(record.get(field), types[field])
                    for record, types in sides
                    for field in types
                ]
                yield partition, offset, *fields, ts


def _enrich_items(
    items: Iterable[tuple], brands: list[tuple], statuses: list[tuple]
) -> Iterator[tuple]:
    for *item, brand_id, status_id, ts in items:
        for brand in brands:
            if (
                brand_id is not None
                and brand[0] == brand_id
                and abs(brand[-1] - ts) <= MINUTE
            ):
                for status in statuses:
                    if (
                        status_id is not None
                        and status[0] == status_id
                        and abs(status[-1] - ts) <= MINUTE
                    ):
                        yield *item, brand[1], *status[1:3]


def _decode_cart_actions(tables: Tables) -> Iterator[tuple]:
    for topic, action in (
        (shop.ITEM_ADDED_TOPIC, "ADD"),
        (shop.ITEM_REMOVED_TOPIC, "REMOVE"),
    ):
        for _, _, cart, item, _ in _decode_messages(tables, shop.AVRO_MESSAGES, topic):
            yield cart, item, action


def items_topic_publish(tables: Tables) -> Iterable[tuple]:
    return (row[1:] for row in _encode_messages(tables, shop.ALL_ITEMS))


def split_streams_publish(tables: Tables) -> Iterable[tuple]:
    return _encode_messages(tables, shop.BRANDS, shop.TAX_STATUS, shop.UNENRICHED_ITEMS)


def cart_deltas_publish(tables: Tables) -> Iterable[tuple]:
    return _encode_messages(tables, shop.ITEM_ADDED, shop.ITEM_REMOVED)


def enriched_items_publish(tables: Tables) -> Iterable[tuple]:
    inputs = (
        [row[1:] for row in tables[table]]
        for table in (shop.UNENRICHED_ITEMS, shop.BRANDS, shop.TAX_STATUS)
    )
    return (
        _encode_hex_frames(shop.ENRICHED_ITEMS_TOPIC, row)
        for row in _enrich_items(*inputs)
    )


def enriched_items_from_messages(
    tables: Tables, message_table: Table = shop.JSON_MESSAGES
) -> Iterable[tuple]:
    topics = (shop.UNENRICHED_ITEMS_TOPIC, shop.BRANDS_TOPIC, shop.TAX_STATUS_TOPIC)
    return _enrich_items(
        *(
            [row[2:] for row in _decode_messages(tables, message_table, topic)]
            for topic in topics
        )
    )


def enriched_topic_readback(tables: Tables) -> Iterable[tuple]:
    return enriched_items_from_messages(tables, shop.AVRO_MESSAGES)


def cart_group_takeover(tables: Tables) -> Iterable[tuple]:
    commits = sorted(
        row[::-1] for row in tables[shop.OFFSET_COMMITS] if row[0] == "cart_service"
    )
    committed_offsets = {
        (topic, partition): offset for _, offset, partition, topic, _ in commits
    }
    end_offsets = {
        row[:2]: row[2] + 1
        for row in sorted(tables[shop.JSON_MESSAGES], key=lambda row: row[2])
    }
    for topic, action in (
        (shop.ITEM_ADDED_TOPIC, "ADD"),
        (shop.ITEM_REMOVED_TOPIC, "REMOVE"),
    ):
        for partition, offset, cart, item, _ in _decode_messages(
            tables, shop.JSON_MESSAGES, topic
        ):
            start_offset = committed_offsets.get((topic.name, partition))
            if (
                start_offset is None
                or start_offset > end_offsets[topic.name, partition]
                or offset >= start_offset
            ):
                yield cart, item, action


def all_items_view(tables: Tables) -> Iterable[tuple]:
    return (
        row[:-1]
        for row in _decode_messages(tables, shop.AVRO_MESSAGES, shop.ITEMS_TOPIC)
    )


def items_json_decode(tables: Tables) -> Iterable[tuple]:
    return (
        row[:-1]
        for row in _decode_messages(tables, shop.JSON_MESSAGES, shop.ITEMS_TOPIC)
    )


def items_table_upsert(tables: Tables) -> Iterable[tuple]:
    latest_by_id = {}
    for topic, _, _, ts, key, value in sorted(
        tables[shop.JSON_MESSAGES], key=lambda row: (row[3], *row[1:3])
    ):
        key_record = read_json_object(key or b"")
        if (
            topic == "items"
            and isinstance(key_record, dict)
            and try_cast(key_record.get("id"), "bigint") is not None
        ):
            if value is None:
                latest_by_id.pop(key_record["id"], None)
            elif isinstance(fields := read_json_object(value), dict):
                values = (
                    try_cast(fields.get(name), dtype)
                    for name, dtype in shop.ITEMS_TOPIC.value_types.items()
                )
                latest_by_id[key_record["id"]] = (key_record["id"], *values, ts)
    return latest_by_id.values()


def merged_cart_messages(tables: Tables) -> Iterable[tuple]:
    return (
        _encode_hex_frames(shop.CART_ACTIONS_TOPIC, action)
        for action in _decode_cart_actions(tables)
    )


def cart_state_from_messages(tables: Tables) -> Iterable[tuple]:
    quantities = Counter()
    for cart, item, action in _decode_cart_actions(tables):
        quantities[cart, item] += 1 if action == "ADD" else -1
    return (
        (*line_key, quantity)
        for line_key, quantity in quantities.items()
        if quantity > 0
    )


def avro_dead_letters(tables: Tables) -> Iterable[tuple]:
    decode = _make_avro_reader(tables)
    for *message_id, _, key, value in set(tables[shop.AVRO_MESSAGES]):
        for side, frame in (("key", key), ("value", value)):
            if frame is not None and isinstance(reason := decode(frame), str):
                yield *message_id, side, reason, frame.hex().upper()


def avro_to_json_transcode(tables: Tables) -> Iterable[tuple]:
    decode = _make_avro_reader(tables)
    for *message_id, _, key, value in set(tables[shop.AVRO_MESSAGES]):
        records = [None if frame is None else decode(frame) for frame in (key, value)]
        if not any(isinstance(record, str) for record in records):
            yield *message_id, *(
                None if record is None else encode_json_record(record)
                for record in records
            )


def topic_router(tables: Tables) -> Iterable[tuple]:
    for *message_id, _, key, value in set(tables[shop.JSON_MESSAGES]):
        if message_id[0] not in {topic.name for topic in shop.SOURCE_TOPICS}:
            yield *message_id, "unknown_topic"
        elif value is None:
            yield *message_id, "tombstone"
        elif key is not None and isinstance(read_json_object(key), str):
            yield *message_id, "bad_key"
        else:
            yield *message_id, (
                "bad_value" if isinstance(read_json_object(value), str) else "routed"
            )


def json_field_audit(tables: Tables) -> Iterable[tuple]:
    def classify_field(record: dict, field: str, dtype: str | None) -> str:
        if dtype is None:
            return "undeclared"
        if record.get(field) is None:
            return "null" if field in record else "missing"
        return "unfit" if try_cast(record[field], dtype) is None else "ok"

    topics = {topic.name: topic for topic in shop.SOURCE_TOPICS}
    ts_by_group = defaultdict(list)
    for topic_name, _, _, ts, key, value in set(tables[shop.JSON_MESSAGES]):
        if topic := topics.get(topic_name):
            for side, payload, types in (
                ("key", key, topic.key_types),
                ("value", value, topic.value_types),
            ):
                if isinstance(record := read_json_object(payload or b""), dict):
                    for field in record.keys() | types.keys():
                        ts_by_group[
                            topic_name,
                            side,
                            field,
                            classify_field(record, field, types.get(field)),
                        ].append(ts)
    return (
        (*group, len(timestamps), min(timestamps), max(timestamps))
        for group, timestamps in ts_by_group.items()
    )


def cart_hold_times(tables: Tables) -> Iterable[tuple]:
    deltas = [
        (ts, is_removal, cart, item)
        for is_removal, table in enumerate((shop.ITEM_ADDED, shop.ITEM_REMOVED))
        for cart, item, ts in tables[table]
        if cart is not None and item is not None
    ]
    add_counts, queues = Counter(), defaultdict(deque)
    for ts, is_removal, cart, item in sorted(deltas):
        if not is_removal:
            add_counts[cart, item] += 1
            queues[cart, item].append((cart, item, add_counts[cart, item], ts))
        elif queues[cart, item]:
            unit = queues[cart, item].popleft()
            yield *unit, ts, (ts - unit[-1]) // timedelta(milliseconds=1)
    yield from ((*unit, None, None) for queue in queues.values() for unit in queue)


def item_affinity_groups(tables: Tables) -> Iterable[tuple]:
    carts_by_item = defaultdict(set)
    for cart, item, _ in tables[shop.ITEM_ADDED]:
        if cart is not None and item is not None:
            carts_by_item[item].add(cart)
    components = {item: {item} for item in carts_by_item}
    degrees = Counter()
    for item_a, item_b in combinations(carts_by_item, 2):
        shared_count = len(carts_by_item[item_a] & carts_by_item[item_b])
        if shared_count >= 2 and 10 * shared_count >= len(
            carts_by_item[item_a] | carts_by_item[item_b]
        ):
            degrees.update([item_a, item_b])
            merged = components[item_a] | components[item_b]
            components.update(dict.fromkeys(merged, merged))
    return (
        (item, min(component), len(component), degrees[item])
        for item, component in components.items()
    )


def count_page_transitions(tables: Tables) -> dict[str, Counter]:
    """Return the next-page transition counts for each page."""
    valid_rows = [
        row for row in tables[shop.PAGEVIEWS] if None not in (row[0], row[1], row[3])
    ]
    views = sorted((user, ts, arrival, url) for url, user, _, ts, arrival in valid_rows)
    transitions = {url: Counter() for *_, url in views}
    for (user, ts, _, url), (next_user, next_ts, _, next_url) in pairwise(views):
        if user == next_user and next_ts - ts <= 10 * MINUTE:
            transitions[url][next_url] += 1
    return transitions


def next_page_model(tables: Tables) -> Iterable[tuple]:
    for url, counts in count_page_transitions(tables).items():
        ranking = sorted(
            counts.items(), key=lambda transition: (-transition[1], transition[0])
        )
        for rank_no, (next_url, count) in enumerate(ranking[:3], 1):
            yield url, rank_no, next_url, count, count / counts.total()
