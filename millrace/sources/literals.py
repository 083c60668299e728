"""DataFrames built from literal values, as in ``INSERT INTO table (columns) VALUES ...``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import SchemaError, Table


def create_literal_df(
    spark: SparkSession,
    table: Table,
    values: Sequence[Sequence],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from ``values``, cast to the schema of ``table``. Columns not in ``columns`` are null."""
    columns = list(columns or table.columns)
    if unknown_columns := set(columns) - set(table.columns):
        raise SchemaError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    if any(len(row) != len(columns) for row in values):
        raise SchemaError(f"every row needs one value for each of {', '.join(columns)}")
    if not values:
        return table.empty(spark)
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in values
    )
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
    return table.conform(
        df.withColumns(
            {name: F.lit(None) for name in table.columns if name not in columns}
        )
    )
