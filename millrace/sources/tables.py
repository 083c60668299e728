"""Input table sources that support both batch and streaming reads."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import clock_time
from millrace.schemas import Table
from millrace.session import get_shuffle_parallelism
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import create_scratch_folder


class Source(Protocol):
    """Supplies a job's input tables with their declared schemas."""

    spark: SparkSession

    @property
    def paced(self) -> bool:
        """Whether the source is rate-limited, so that a backlog may span several micro-batches."""

    @property
    def clocked(self) -> bool:
        """Whether ``proc_time`` is wall-clock time, which advances even without input."""
        return False

    def unpaced(self) -> Source:
        """Return this source without a rate limit, so that each micro-batch reads all available data."""
        return self

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with its stored schema, for validation. ``read`` fills missing columns with null."""
        return self.read(table)

    def stream(self, table: Table) -> DataFrame:
        """Stream the table from the beginning, including rows appended later."""


@dataclass(frozen=True)
class ParquetTables(Source):
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a folder that receives new files."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    @property
    def paced(self) -> bool:
        return self.files_per_batch is not None

    def unpaced(self) -> ParquetTables:
        return replace(self, files_per_batch=None)

    def replayed(self, table: Table, num_batches: int) -> ParquetTables:
        """Return a source that replays ``table`` in about ``num_batches`` micro-batches to simulate live input.

        A table with fewer files than batches is first repartitioned into a scratch folder.
        """
        df, folder = self.read(table), self.folder
        if (num_files := len(df.inputFiles())) < num_batches:
            folder = str(create_scratch_folder(self.spark))
            num_files = num_batches * get_shuffle_parallelism(self.spark)
            df.repartition(num_files).write.parquet(f"{folder}/{table.name}.parquet")
        return ParquetTables(self.spark, folder, math.ceil(num_files / num_batches))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self._path(table).pattern)

    def read_as_stored(self, table: Table) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path(table).pattern, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return table.empty(self.spark)

    def stream(self, table: Table) -> DataFrame:
        path = self._path(table)
        if not path.exists():
            raise FileNotFoundError(f"no table at {path}")
        reader = self.spark.readStream.schema(table.ddl)
        if self.paced:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source requires a directory or a glob, so match a single file as "<name>.parque[t]".
        return reader.parquet(
            f"{path.pattern[:-1]}[t]" if path.is_file() else path.pattern
        )

    def _path(self, table: Table) -> SharedPath:
        return SharedPath(self.spark, self.folder) / f"{table.name}.parquet"


@dataclass(frozen=True)
class ClockStamped(Source):
    """Wraps a source, replacing the recorded ``proc_time`` with the wall-clock time at which the job reads each row.

    Spark evaluates the current time once per micro-batch, so the trigger interval should not exceed the window size.
    """

    source: Source

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @property
    def paced(self) -> bool:
        return self.source.paced

    @property
    def clocked(self) -> bool:
        return True

    def unpaced(self) -> ClockStamped:
        return ClockStamped(self.source.unpaced())

    def read(self, table: Table) -> DataFrame:
        return _stamp_proc_time(self.source.read(table))

    def read_as_stored(self, table: Table) -> DataFrame:
        return _stamp_proc_time(self.source.read_as_stored(table))

    def stream(self, table: Table) -> DataFrame:
        return _stamp_proc_time(self.source.stream(table))


def _stamp_proc_time(df: DataFrame) -> DataFrame:
    return df.withColumn("proc_time", clock_time()) if "proc_time" in df.columns else df


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table from a :class:`ParquetTables` folder."""
    return ParquetTables(spark, folder).read(table)
