"""Test helpers for converting data between Python tuples, Parquet directories, DuckDB and Spark."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millrace import Job, Mode, ParquetTables, shop
from millrace.plans.topics.own_tables import EVENTS
from millrace.schemas import Table

Tables = Mapping[Table, list[tuple]]
INPUT_TABLES = (*shop.INPUT_TABLES, EVENTS)

# One hour before daylight saving time starts in New York, the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(Table("rows", ddl), rows), ddl)


def _to_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_tables(data_dir: Path, tables: Tables) -> Path:
    """Append one Parquet file to each given table and ensure that every input table has a directory."""
    for table in INPUT_TABLES:
        (data_dir / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        staging_path = data_dir / f".{uuid4().hex}"
        pq.write_table(_to_arrow_table(table, rows), staging_path)
        staging_path.rename(
            data_dir / f"{table.name}.parquet" / f"{uuid4().hex}.parquet"
        )
    return data_dir


def read_tables(data_dir: Path) -> Tables:
    return {
        table: _arrow_to_tuples(pq.read_table(data_dir / f"{table.name}.parquet"))
        for table in INPUT_TABLES
    }


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def run_sql(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = data_dir / f"{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


class IncrementalJobHarness:
    """Append to input tables incrementally and create jobs that resume from a shared target directory."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.inputs = write_tables(base_dir / "inputs", {})
        self.target = base_dir / f"job-{uuid4().hex}"

    def add(self, table: Table, *rows: tuple) -> None:
        write_tables(self.inputs, {table: list(rows)})

    def job(
        self, mode: Mode = Mode.CATCH_UP, files_per_batch: int | None = None, **options
    ) -> Job:
        return Job(
            ParquetTables(self.spark, str(self.inputs), files_per_batch),
            str(self.target),
            mode,
            **options,
        )
