"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import get_shuffle_parallelism

_SLICES_PER_TASK = 4
_SAMPLE_HASH_BUCKETS = 1 << 40


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str) -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], total_rows: int, limit: int
) -> DataFrame:
    """Sample at most ``limit`` of ``total_rows`` rows by a hash of ``key_cols``, independently of partitioning.

    A map-side filter reduces the input to about twice the limit before partitions are merged.
    """
    hash_bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_HASH_BUCKETS))
    fraction = min(1.0, (2 * limit + 32) / max(total_rows, 1))
    return (
        df.where(hash_bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(hash_bucket, *key_cols)
        .limit(limit)
    )


def number_rows(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each non-null group, ordered by a hash of ``key_cols``.

    To avoid sending a whole group to one task, rows are numbered within hash ranges and then offset by the row
    count of the preceding ranges. The result does not depend on the number of ranges. ``df`` is read twice.
    """
    range_col = unused_column_name(df, "part")
    offset_col = unused_column_name(df, "start")
    key_hash = F.xxhash64(*key_cols)
    range_bits = (
        _SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    ).bit_length()
    bucketed_df = df.withColumn(range_col, F.shiftright(key_hash, 64 - range_bits))
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(range_col)
    )
    offsets_df = (
        bucketed_df.groupBy(group_col, range_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, running_total - F.col(offset_col))
    )
    numbered_df = bucketed_df.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(group_col, range_col).orderBy(key_hash, *key_cols)
        )
        - 1,
    )
    return (
        numbered_df.join(offsets_df, [group_col, range_col])
        .withColumn(output_col, F.col(offset_col) + F.col(output_col))
        .drop(range_col, offset_col)
    )


def deduplicate_selected(
    df: DataFrame, key_struct: Column, keys_df: DataFrame, preference: Column
) -> DataFrame:
    """Return the first row, ordered by ``preference``, for each ``key_struct`` in the single-column ``keys_df``.

    The input columns are preserved. Rows are shuffled only once because the join and the window use the same key.
    """
    key_col = unused_column_name(df, "identity")
    temp_col = unused_column_name(df, "place")
    # If the structs differed in field nullability, the join would partition by a cast instead of by the join key.
    keyed_df = df.withColumn(key_col, key_struct.cast(keys_df.schema[0].dataType))
    lookup_df = keys_df.toDF(temp_col)
    matched_df = keyed_df.join(
        lookup_df, keyed_df[key_col] == lookup_df[temp_col], "left_semi"
    )
    ranked_df = matched_df.withColumn(
        temp_col, F.row_number().over(Window.partitionBy(key_col).orderBy(preference))
    )
    return ranked_df.where(F.col(temp_col) == 1).drop(key_col, temp_col)
