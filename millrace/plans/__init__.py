"""The shop's jobs, organised by domain.

A module provides up to three kinds of function per job: a DataFrame transformation;
an entry point that takes a :class:`~millrace.streaming.job.Job` and handles reading, writing and
resuming; and a query function of ``(spark, data_dir)`` that runs the job once and returns its result.
Each package's ``sql`` directory contains the DuckDB reference queries that the tests compare results against.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has no SQL equivalent."""
    sql_file = (
        files(query.__module__.rpartition(".")[0] or query.__module__)
        / "sql"
        / f"{query.__name__}.sql"
    )
    return sql_file.read_text() if sql_file.is_file() else None
