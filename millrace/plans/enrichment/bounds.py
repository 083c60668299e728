"""Tune the enrichment join's time bound: a narrow bound drops items and a wide one causes fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import SECOND
from millrace.operators.as_of import as_of_join, windowed_totals
from millrace.plans.enrichment.sides import JoinSides
from millrace.sources.tables import ParquetTables


def sweep_join_bounds(sides: JoinSides, bound_seconds: Sequence[int]) -> DataFrame:
    """For each bound, count the items that would produce zero, one or multiple rows, and the total output rows.

    Matches for all bounds are counted in one pass, without running the interval joins.
    """

    def build_count_specs(side: str) -> dict:
        return {
            seconds * SECOND: {f"{side}_{seconds}": F.lit(1)}
            for seconds in bound_seconds
        }

    def build_metrics(seconds: int) -> Column:
        row_count = F.coalesce(
            F.col(f"brands_{seconds}") * F.col(f"statuses_{seconds}"), F.lit(0)
        )
        return F.struct(
            F.lit(seconds).alias("bound_seconds"),
            F.count_if(row_count == 0).alias("lost_items"),
            F.count_if(row_count == 1).alias("single_items"),
            F.count_if(row_count > 1).alias("multiplied_items"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias("output_rows"),
        )

    match_counts = as_of_join(
        sides.items.select("brand_id", "tax_status_id", "item_time"),
        "item_time",
        windowed_totals(
            sides.brands, "brand_id", "brand_time", build_count_specs("brands")
        ),
        windowed_totals(
            sides.statuses, "tax_status_id", "tax_time", build_count_specs("statuses")
        ),
    )
    return match_counts.agg(
        F.array(*map(build_metrics, bound_seconds)).alias("sweep")
    ).select(F.inline("sweep"))


def enrichment_bound_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    bound_seconds: Sequence[int] = (10, 30, 60, 120, 300),
) -> DataFrame:
    """Count the items the enrichment join drops or duplicates at each bound (10 seconds to 5 minutes by default)."""
    return sweep_join_bounds(
        JoinSides.open(ParquetTables(spark, data_dir).read), bound_seconds
    )
