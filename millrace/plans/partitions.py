"""Partition sizing for cases where adaptive query execution (AQE) cannot choose a good count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from millrace.plans import limits

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Estimated input bytes per additional core, and per additional task once all cores are in use.
_BYTES_PER_CORE = 256 << 10
_BYTES_PER_TASK = 4 << 20

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_RANGE_PARTITIONS = 100_000


def estimate_shuffle_partitions(df: DataFrame, all_cores: bool = False) -> int:
    """Estimate a partition count from the size of ``df``, capped at the session's setting."""
    spark = df.sparkSession
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_cores = spark.sparkContext.defaultParallelism
    target_cores = (
        num_cores if all_cores else min(num_cores, 1 + size_bytes // _BYTES_PER_CORE)
    )
    return min(
        max(target_cores, size_bytes // _BYTES_PER_TASK),
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition round-robin, or by ``keys``, for compute-intensive work.

    AQE coalesces partitions by byte size, which would leave such work running on too few cores.
    """
    return df.repartition(estimate_shuffle_partitions(df, all_cores=True), *keys)


def estimate_range_partitions(df: DataFrame) -> int:
    """Estimate how many partitions a sort needs for each to fit in task memory.

    Uses the row count, since compressed size is a poor predictor of memory usage.
    """
    return min(
        math.ceil(df.count() / limits.ROWS_PER_RANGE_PARTITION.of(df)),
        _MAX_RANGE_PARTITIONS,
    )


def repartition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Apply ``repartitionByRange``, scaling the partition count to keep partition size bounded."""
    num_partitions = estimate_range_partitions(df)
    if num_partitions <= 1:
        return df.repartitionByRange(*order_by)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(num_partitions, num_cores), *order_by)
