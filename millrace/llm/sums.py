"""Sum a fixed-shape NumPy statistic over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic`` over all Arrow batches of ``df``. Spark merges the partial sums; only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic, batches), np.zeros(shape))
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    sums = (
        df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    flat_indices, values = sums.toArrow().columns
    result = np.zeros(shape)
    result.flat[flat_indices.to_numpy()] = values.to_numpy()
    return result
