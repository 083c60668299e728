"""Skew-tolerant per-key selection and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, all_not_null


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task sends at most
    ``limit`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= limit)


def latest_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's latest row by ``order``, with all columns. Like any top-1, it is reduced before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(*(F.desc(column) for column in order))
    )
    return df.withColumn("_recency", rank).where("_recency = 1").drop("_recency")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {column: f"_right_{column}" for column in key}
    condition = all_of(
        F.col(column).eqNullSafe(F.col(alias))
        for column, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` columns have a null-safe match in ``right``."""
    return null_safe_join(left, right.select(*key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` columns have no null-safe match in ``right``."""
    return null_safe_join(left, right.select(*key), key, "left_anti")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each fact to the dimension row with the same key. Null keys never match.

    Spark broadcasts the dimension if its runtime size allows; otherwise adaptive execution splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which Spark
    would skip for a dimension just aggregated by the same key. A null-safe comparison hashes
    differently, which keeps that shuffle in the plan.
    """
    return null_safe_join(facts, dimension.where(all_not_null(*key)), key, how)
