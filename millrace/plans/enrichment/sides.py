"""Enrichment inputs with disambiguated column names, and the interval joins between them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace import shop
from millrace.functions.times import MINUTE
from millrace.operators.intervals import interval_join
from millrace.operators.salting import (
    Salting,
    measure_hot_keys,
    max_salts_for_unlisted_keys,
)
from millrace.schemas import Table

# Maximum time difference, in either direction, between an item and a matching brand or tax status message.
MATCH_BOUND = MINUTE
SIDE_TABLES = (shop.UNENRICHED_ITEMS, shop.BRANDS, shop.TAX_STATUS)

_JOIN_KEYS = ("brand_id", "tax_status_id")
_COLUMN_NAMES = (
    {"msg_id": "item_msg_id", "proc_time": "item_time"},
    {
        "msg_id": "brand_msg_id",
        "proc_time": "brand_time",
        "id": "brand_id",
        "name": "brand_name",
    },
    {"msg_id": "tax_msg_id", "proc_time": "tax_time", "id": "tax_status_id"},
)

# Salting configuration for each join key.
SaltingByKey = Mapping[str, Salting]


class JoinSides(NamedTuple):
    """The inputs of the enrichment join: items, brands and, optionally, tax statuses."""

    items: DataFrame
    brands: DataFrame
    statuses: DataFrame | None = None

    @classmethod
    def of(cls, *dfs: DataFrame) -> JoinSides:
        """Rename the input columns so that only the join keys ``brand_id`` and ``tax_status_id`` are shared."""
        return cls(
            *(df.withColumnsRenamed(renames) for df, renames in zip(dfs, _COLUMN_NAMES))
        )

    @classmethod
    def open(
        cls, read: Callable[[Table], DataFrame], tables: Sequence[Table] = SIDE_TABLES
    ) -> JoinSides:
        """Load the tables using a source's ``read`` or ``stream`` method."""
        return cls.of(*map(read, tables))

    def with_times(self) -> list[tuple[DataFrame, str]]:
        """Return each side paired with the name of its time column."""
        return [
            (df, renames["proc_time"])
            for df, renames in zip(self, _COLUMN_NAMES)
            if df is not None
        ]

    def hot_keys(self) -> dict[str, list[tuple[int, int]]]:
        """Return the brand and status ids with too many items for one task, and the salt count each needs."""
        return measure_hot_keys(self.items, _JOIN_KEYS)

    def branded(
        self, bound: timedelta, salting: SaltingByKey, how: str = "inner"
    ) -> DataFrame:
        """Join each item to all of its brand's messages within ``bound``."""
        return _join_dimension(
            self.items, self.brands, "brand_id", "brand_time", bound, salting, how
        )

    def enriched(
        self, bound: timedelta, salting: SaltingByKey, how: str = "inner"
    ) -> DataFrame:
        """Join each item to every combination of its brand and tax status messages within ``bound``."""
        branded = self.branded(bound, salting, how).drop("brand_time")
        return _join_dimension(
            branded, self.statuses, "tax_status_id", "tax_time", bound, salting, how
        )


def build_item_salting(
    hot_keys: Mapping[str, Iterable[tuple[int, int]]],
    least: Mapping[str, int],
    measured_until: int | None = None,
) -> SaltingByKey:
    """Salt ``hot_keys`` as measured. After ``measured_until``, ``least`` sets the minimum salt count for every key."""

    def build_salting(join_key: str, min_salts: int) -> Salting:
        hot_salts = dict(hot_keys[join_key])
        return Salting(
            join_key,
            "item_msg_id",
            hot_salts,
            min(max_salts_for_unlisted_keys(hot_salts), min_salts),
            min_salts,
            measured_until,
        )

    return {
        join_key: build_salting(join_key, min_salts)
        for join_key, min_salts in least.items()
    }


def _join_dimension(
    items: DataFrame,
    dimension: DataFrame,
    join_key: str,
    time_col: str,
    bound: timedelta,
    salting: SaltingByKey,
    how: str,
) -> DataFrame:
    return interval_join(
        items,
        dimension,
        [join_key],
        "item_time",
        time_col,
        bound,
        bound,
        how,
        salting[join_key],
    )
