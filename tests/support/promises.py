"""Assertions for approximate or non-deterministic results, each named after the query it validates."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import permutations

import numpy as np

from millrace import shop
from millrace.plans.topics.own_tables import EVENTS
from tests.support.brute_force import count_page_transitions
from tests.support.tables import Tables, assert_same_rows
from tests.support.wire import encode_json_record


def _floor_timestamp(time: datetime, minutes: int) -> datetime:
    return time - (time - datetime(1970, 1, 1)) % timedelta(minutes=minutes)


def items_json_publish(rows: list[tuple], tables: Tables) -> None:
    expected = [
        (
            msg_id,
            encode_json_record({"id": key}),
            encode_json_record(dict(zip(shop.ITEMS_TOPIC.value_types, value))),
        )
        for msg_id, key, *value, _ in tables[shop.ALL_ITEMS]
    ]
    assert_same_rows([(msg_id, key, value) for msg_id, _, key, value in rows], expected)
    key_partitions = {(key, partition) for _, partition, key, _ in rows}
    assert len(key_partitions) == len(dict(key_partitions))
    assert not rows or {partition for _, partition in key_partitions} == {0, 1, 2}


def pageviews_wall_clock_windows(rows: list[tuple], tables: Tables) -> None:
    views = tables[shop.PAGEVIEWS]
    assert sum(row[2] for row in rows) == len(views)
    assert sum(row[3] for row in rows) == sum(url is not None for url, *_ in views)
    assert all(
        start + timedelta(seconds=1) == end <= closed_at
        for start, end, _, _, closed_at in rows
    )
    assert len({row[0] for row in rows}) == len(rows)


def items_wall_clock_view(rows: list[tuple], tables: Tables) -> None:
    assert_same_rows(
        [row[:7] for row in rows], [row[:7] for row in tables[shop.ALL_ITEMS]]
    )
    windows = defaultdict(list)
    for msg_id, item, *_, read_at, start, end, _, sort_no in rows:
        assert start == _floor_timestamp(read_at, 10) == end - timedelta(minutes=10)
        assert abs(datetime.now(UTC).replace(tzinfo=None) - read_at) < timedelta(
            hours=1
        )
        windows[start].append((item is not None, item, msg_id, sort_no))
    assert all(
        [row[-1] for row in sorted(items)] == list(range(1, len(items) + 1))
        for items in windows.values()
    )


def _assert_keys_spread_over_twelve_partitions(key_partitions: set[tuple]) -> None:
    partitions = {partition for _, partition in key_partitions}
    assert len(key_partitions) == len(dict(key_partitions))
    assert (
        partitions == set(range(12))
        if len(key_partitions) >= 200
        else partitions <= set(range(12))
    )


def own_table_topic(rows: list[tuple], tables: Tables) -> None:
    assert Counter(repr(row[:-1]) for row in rows) == Counter(map(repr, tables[EVENTS]))
    _assert_keys_spread_over_twelve_partitions({(row[2], row[-1]) for row in rows})


def topic_repartition(rows: list[tuple], tables: Tables) -> None:
    def to_hex(payload: bytes | None) -> str | None:
        return None if payload is None else payload.hex().upper()

    messages = [
        (*row[:4], *map(to_hex, row[4:])) for row in set(tables[shop.AVRO_MESSAGES])
    ]
    assert_same_rows([row[:6] for row in rows], messages)
    log_times = {}
    repartitioned = defaultdict(list)
    key_partitions_by_topic = defaultdict(set)
    for topic, partition, offset, time, key, _, new_partition, new_offset in sorted(
        rows
    ):
        log_times[topic, partition] = max(time, log_times.get((topic, partition), time))
        repartitioned[topic, new_partition].append(
            (log_times[topic, partition], partition, offset, new_offset)
        )
        if key is not None:
            key_partitions_by_topic[topic].add((key, new_partition))
    assert all(
        [row[-1] for row in sorted(part)] == list(range(len(part)))
        for part in repartitioned.values()
    )
    for key_partitions in key_partitions_by_topic.values():
        _assert_keys_spread_over_twelve_partitions(key_partitions)


def distinct_users_approx(rows: list[tuple], tables: Tables) -> None:
    users = defaultdict(list)
    for _, user, _, ts, _ in tables[shop.PAGEVIEWS]:
        for minutes in (1, 10, 60) if user is not None and ts is not None else ():
            users[minutes, _floor_timestamp(ts, minutes)].append(user)
    assert_same_rows(
        [row[:3] for row in rows],
        [(*window, len(user_ids)) for window, user_ids in users.items()],
    )
    for minutes, start, _, estimate in rows:
        exact = len(set(users[minutes, start]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def arrival_lag_quantiles(rows: list[tuple], tables: Tables) -> None:
    lags = defaultdict(list)
    for *_, ts, arrival in tables[shop.PAGEVIEWS]:
        if ts is not None:
            lags[_floor_timestamp(arrival, 10)].append(
                (arrival - ts) // timedelta(milliseconds=1)
            )
    assert_same_rows(
        [(*row[:2], row[-1]) for row in rows],
        [(start, len(ms), max(ms)) for start, ms in lags.items()],
    )
    for start, count, *quantiles, _ in rows:
        sorted_lags = sorted(lags[start])
        rank_tol = 0.001 * count + 1
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                estimate
                in sorted_lags[
                    max(0, math.ceil(q * count - rank_tol) - 1) : math.floor(
                        q * count + rank_tol
                    )
                ]
            )


def heavy_urls(rows: list[tuple], tables: Tables) -> None:
    views = [
        (_floor_timestamp(arrival, 60), url)
        for url, *_, arrival in tables[shop.PAGEVIEWS]
        if url is not None
    ]
    counts = Counter(views)
    totals = Counter(hour for hour, _ in views)
    heavy_hitters = {(hour, url) for hour, url, *_ in rows}
    assert len(heavy_hitters) == len(rows)
    assert heavy_hitters >= {
        hour_url
        for hour_url, count in counts.items()
        if count >= 0.01 * totals[hour_url[0]]
    }
    for hour, url, estimate, total in rows:
        assert total == totals[hour]
        assert counts[hour, url] >= 0.008 * total
        assert abs(estimate - counts[hour, url]) <= 0.002 * total


def page_importance(rows: list[tuple], tables: Tables) -> None:
    edges = count_page_transitions(tables)
    in_degrees = sum(edges.values(), Counter())
    assert_same_rows(
        [row[:3] for row in rows],
        [(url, in_degrees[url], out.total()) for url, out in edges.items()],
    )
    urls, n = [row[0] for row in rows], len(rows)
    if n:
        adjacency = np.array(
            [
                [edges[url][target] if edges[url] else 1 for target in urls]
                for url in urls
            ],
            float,
        )
        pagerank = np.linalg.solve(
            np.eye(n) - 0.85 * (adjacency.T / adjacency.sum(axis=1)),
            np.full(n, 0.15 / n),
        )
        np.testing.assert_allclose([row[3] for row in rows], pagerank, rtol=1e-3)
        assert math.isclose(sum(row[3] for row in rows), 1)


def roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    negatives = sorted(s for label, s in labeled_scores if not label)
    concordant = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for label, s in labeled_scores
        if label
    ]
    return sum(concordant) / len(concordant) / len(negatives)


def cart_removal_model(rows: list[tuple], tables: Tables) -> None:
    removed = {row[:2] for row in tables[shop.ITEM_REMOVED]}
    cart_lines = {row[:2] for row in tables[shop.ITEM_ADDED] if None not in row}
    assert_same_rows(
        [row[:3] for row in rows],
        [(*line, line in removed) for line in cart_lines if line[0] % 5 == 0],
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if len(rows) >= 1000:
        train_labels = defaultdict(list)
        for cart, item in cart_lines:
            if cart % 5:
                train_labels[item].append((cart, item) in removed)
        base_rate = np.concatenate(list(train_labels.values())).mean()
        item_baseline = [
            (label, np.mean(train_labels.get(item, base_rate)))
            for _, item, label, _ in rows
        ]
        assert roc_auc([row[2:] for row in rows]) >= roc_auc(item_baseline)
        assert abs(np.mean([row[3] for row in rows]) - base_rate) <= 0.02


def cart_recommendations(rows: list[tuple], tables: Tables) -> None:
    carts = defaultdict(dict)
    for time, item, cart in sorted(
        row[::-1] for row in tables[shop.ITEM_ADDED] if None not in row
    ):
        carts[cart].setdefault(item, time)
    holdout = {
        cart: items.popitem()[0] for cart, items in carts.items() if len(items) >= 3
    }
    popularity = Counter(item for items in carts.values() for item in items)
    pair_counts = defaultdict(Counter)
    neighbor_counts = defaultdict(Counter)
    for items in carts.values():
        for (position, item), (other_position, other) in permutations(
            enumerate(items), 2
        ):
            pair_counts[item][other] += 1
            neighbor_counts[item][other] += abs(position - other_position) <= 8
    rules = {}
    for item, total in popularity.items():
        rules[item] = Counter(
            {
                other: n * 10**6 // total
                for other, n in neighbor_counts[item].items()
                if n >= 2
            }
        )

    def get_top_five(scores: dict, cart_items: dict) -> list:
        return sorted(
            scores.keys() - cart_items.keys(), key=lambda item: (-scores[item], item)
        )[:5]

    expected, baseline_hits = [], 0
    for cart, items in carts.items():
        scores = {item: -1 / count for item, count in popularity.items()}
        scores |= {
            item: score_ppm / 1e6
            for item, score_ppm in sum(map(rules.get, items), Counter()).items()
        }
        expected += [
            (cart, rank, item, scores[item])
            for rank, item in enumerate(get_top_five(scores, items), 1)
        ]
        baseline_hits += holdout.get(cart) in get_top_five(
            sum((pair_counts[item] for item in items), Counter()), items
        )
    assert_same_rows(rows, expected)
    if len(holdout) >= 1000:
        assert (
            sum(holdout.get(cart) == item for cart, _, item, _ in rows) >= baseline_hits
        )
