"""Scratch space in the cluster's shared checkpoint folder, so that it survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from millrace.session import is_local
from millrace.storage.paths import SharedPath

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing :func:`scratch_scope` or, without one, of the application.
    """
    folder = SharedPath(spark, _get_checkpoint_root(spark)) / f"millrace-{uuid4().hex}"
    folder.make_folder()
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``, and also gives downstream plans column pruning
    and accurate size statistics, which Spark uses to choose broadcast joins.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark) / "rows"
    df.write.parquet(str(path), partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path.pattern)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
