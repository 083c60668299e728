"""Small helpers for building conditions and projections."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_ARRAY = 65_536


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return all_of(F.col(column).isNotNull() for column in columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replicate_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``index_col``.

    Exploding in two stages bounds the size of the intermediate arrays.
    """
    chunks_df = rows.withColumn(
        "_top", F.expr(f"explode(sequence({count_col}, 1, -{_COPIES_PER_ARRAY}))")
    )
    copy_index = F.expr(
        f"explode(sequence(greatest(_top - {_COPIES_PER_ARRAY} + 1, 1), _top))"
    )
    return chunks_df.withColumn(index_col, copy_index).drop(count_col, "_top")


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse a
    payload several times. It does not inline through generators, so a single-row generator acts as
    an optimization barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
