"""Synthetic pageviews for demos and load tests. Each row is determined by its row number, arrival time and seed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MILLISECOND, from_instant, interval
from millrace.schemas import Table
from millrace.shop import PAGEVIEWS
from millrace.sources.tables import Source

BROWSERS = ("chrome", "firefox", "safari")


@dataclass(frozen=True)
class GeneratedPageviews(Source):
    """A source that generates ``pageviews`` at ``rows_per_second``, each arriving 1 to 5 seconds after its event time.

    Streaming reads are unbounded and use wall-clock time. Batch reads cover ``seconds`` seconds from ``start``.
    """

    spark: SparkSession
    rows_per_second: int = 100
    seconds: int = 60
    start: datetime = datetime(2025, 1, 1)
    pages: int = 32
    users: int = 100
    seed: int = 0
    paced = True

    def read(self, table: Table) -> DataFrame:
        elapsed = interval(MILLISECOND) * F.expr(
            f"id * 1000 div {self.rows_per_second}"
        )
        proc_time = F.lit(self.start.isoformat()).cast("timestamp_ntz") + elapsed
        return self._pageviews(
            table,
            self.spark.range(self.rows_per_second * self.seconds),
            F.col("id"),
            proc_time,
        )

    def stream(self, table: Table) -> DataFrame:
        rate_df = (
            self.spark.readStream.format("rate")
            .option("rowsPerSecond", self.rows_per_second)
            .load()
        )
        return self._pageviews(
            table, rate_df, F.col("value"), from_instant("timestamp")
        )

    def _pageviews(
        self, table: Table, df: DataFrame, row_number: Column, proc_time: Column
    ) -> DataFrame:
        if table != PAGEVIEWS:
            raise LookupError(
                f"only {PAGEVIEWS.name} can be generated, not {table.name}"
            )

        def random_int(salt: str, bound: int) -> Column:
            return F.pmod(
                F.xxhash64(row_number, F.lit(self.seed), F.lit(salt)), F.lit(bound)
            ).cast("int")

        return df.select(
            F.format_string("/page-%d.html", random_int("url", self.pages)).alias(
                "url"
            ),
            F.format_string("user_%02d", random_int("user", self.users)).alias(
                "user_id"
            ),
            F.get(F.lit(list(BROWSERS)), random_int("browser", len(BROWSERS))).alias(
                "browser"
            ),
            (
                proc_time - interval(MILLISECOND) * (1000 + random_int("lag", 4001))
            ).alias("ts"),
            proc_time.alias("proc_time"),
        )
