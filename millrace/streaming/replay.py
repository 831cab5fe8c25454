"""Backfill helpers that replay a stored table through an incremental job in multiple batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from millrace.plans import limits
from millrace.plans.partitions import estimate_shuffle_partitions
from millrace.plans.storage import get_file_count_and_size
from millrace.streaming.job import StreamJob, create_stream_session

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame, staging_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return all rows as a stream on a dedicated session, in no particular order.

    The file source reads whole files, so the rows are staged, without a shuffle, in files small
    enough to spread across batches. There are about ``batches`` batches, or more if needed to
    respect ``spark.millrace.batchBytes``.
    """
    df.write.option("maxRecordsPerFile", _compute_rows_per_file(df, batches)).parquet(
        staging_dir
    )
    num_files, total_bytes = get_file_count_and_size(df.sparkSession, staging_dir)
    batches = max(batches, math.ceil(total_bytes / limits.BATCH_BYTES.of(df)))
    reader = create_stream_session(
        df.sparkSession, estimate_shuffle_partitions(df)
    ).readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", max(1, num_files // batches)).parquet(
        staging_dir
    )


def split_into_ordered_batches(
    df: DataFrame, order_col: str, batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive, similarly sized ranges of a non-null numeric or time column."""
    quantiles = [i / batches for i in range(1, batches)]
    data_type = df.schema[order_col].dataType
    # Collect the bounds as strings to keep them exact and avoid time zone conversion.
    bounds = percentile_approx(order_col, quantiles, 100).cast("array<string>")
    batch_dfs = []
    for bound in dict.fromkeys((df.agg(bounds).first()[0] or []) if quantiles else []):
        up_to_bound = col(order_col) <= lit(bound).cast(data_type)
        batch_dfs.append(df.filter(up_to_bound))
        df = df.filter(~up_to_bound)
    return [*batch_dfs, df]


def replay_in_order(
    df: DataFrame,
    order_col: str,
    staging_dir: str,
    job_factory: Callable[[DataFrame], StreamJob],
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the rows through a job in ``order_col`` order, and return its final result.

    The job processes each batch before the next one is written. Unlike relying on file
    modification times, this preserves the order on any file system.
    """
    job = None
    rows_per_file = _compute_rows_per_file(df, batches)
    for batch_df in split_into_ordered_batches(df, order_col, batches):
        writer = batch_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(staging_dir, mode="append" if job else "error")
        job = job or job_factory(
            df.sparkSession.readStream.schema(df.schema).parquet(staging_dir)
        )
        result_df = job.catch_up()
    return result_df


def _compute_rows_per_file(df: DataFrame, batches: int) -> int:
    """Return a per-file row limit that gives each batch one file per core it can use."""
    num_cores = min(
        estimate_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(df.count() / (batches * num_cores))
