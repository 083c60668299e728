"""Key salting: distribute a join's hot keys across several tasks when adaptive execution cannot."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.session import get_shuffle_parallelism

SALT = "_salt"
# Any key ranked below this limit by frequency has under 0.4% of the rows.
MAX_HOT_KEYS = 256


@dataclass(frozen=True)
class Salting:
    """Salting configuration: ``ways`` maps values of ``key`` to salt counts, and other values use ``default``.

    ``by`` is a column on the large side whose values vary among rows with the same key. The salt is
    derived from it deterministically, so a retried task sends each row to the same partition.

    Each salt replicates the other side's rows. So ``reserve``, the minimum salt count for a key that could still
    become hot, applies only after ``measured_until``: the timestamp, in microseconds, of the latest measured row.
    """

    key: str
    by: str
    ways: Mapping[int, int]
    default: int = 1
    reserve: int = 1
    measured_until: int | None = None

    def at_most(self, max_salts: int) -> Salting:
        capped = {value: min(count, max_salts) for value, count in self.ways.items()}
        return replace(
            self,
            ways=capped,
            default=min(self.default, max_salts),
            reserve=min(self.reserve, max_salts),
        )

    def spread(self, df: DataFrame, period_start: Column | None = None) -> DataFrame:
        """Assign each row of the large side one of its key's salts. Null keys never match, so they can take any salt.

        ``period_start``, in microseconds, must be equal for rows that should join. If omitted, ``reserve`` always applies.
        """
        row_hash = F.hash(self.by)
        num_salts = self._salts(period_start)
        return df.withColumn(
            SALT,
            F.when(all_not_null(self.key), F.pmod(row_hash, num_salts)).otherwise(
                row_hash
            ),
        )

    def copy(self, df: DataFrame, period_start: Column | None = None) -> DataFrame:
        """Replicate each row of the other side once per salt of its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._salts(period_start) - 1))
        )

    def _salts(self, period_start: Column | None) -> Column:
        min_salts = F.lit(self.reserve)
        if period_start is not None and self.measured_until is not None:
            min_salts = F.when(period_start <= self.measured_until, 1).otherwise(
                min_salts
            )
        return F.greatest(self._measured_salts(), min_salts)

    def _measured_salts(self) -> Column:
        if not self.ways:
            return F.lit(self.default)
        salt_counts = F.map_from_arrays(
            F.lit(list(self.ways)).cast("array<bigint>"),
            F.lit(list(self.ways.values())),
        )
        return F.coalesce(
            F.try_element_at(salt_counts, F.col(self.key)), F.lit(self.default)
        )


def measure_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, list[tuple[int, int]]]:
    """Return each integer column's hot values (over half of a task's share of rows) and the salt counts they need.

    All columns are measured in a single pass using fixed-size sketches.
    """
    sketches = (
        F.expr(f"approx_top_k(`{key}`, {MAX_HOT_KEYS})").alias(key) for key in keys
    )
    stats = df.agg(F.count("*").alias("_total"), *sketches).first()
    rows_per_salt = max(
        1, stats["_total"] / get_shuffle_parallelism(df.sparkSession) / 2
    )
    return {
        key: [
            (value, math.ceil(count / rows_per_salt))
            for value, count in stats[key]
            if value is not None and count > rows_per_salt
        ]
        for key in keys
    }


def max_salts_for_unlisted_keys(hot_keys: Mapping[int, int]) -> int:
    """Return the maximum salt count needed by a key not in ``hot_keys``. Null may have taken one of the top-k slots."""
    return min(hot_keys.values()) if len(hot_keys) >= MAX_HOT_KEYS - 1 else 1
