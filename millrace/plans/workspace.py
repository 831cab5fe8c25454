"""Temporary storage for intermediate tables, cleaned up when the job no longer needs them."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from millrace.plans.storage import locate, make_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A scratch directory under the checkpoint directory, deleted when the ``with`` block exits.

    Results that are read after the block must be saved with :func:`keep` before it exits.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, name)
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = locate(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def save(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that survives executor loss."""
        return _write(rows, f"{self._folder}/{next(self._numbers)}", partition_by)

    def save_and_measure(
        self, rows: DataFrame, *partition_by: str, **aggregates: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Run :meth:`save` and compute named integer SQL aggregates (0 if null) in one pass."""
        observation = Observation()
        metrics = (
            expr(f"coalesce({sql}, 0)").alias(name) for name, sql in aggregates.items()
        )
        saved_df = self.save(rows.observe(observation, *metrics), *partition_by)
        return saved_df, observation.get


def keep(rows: DataFrame, name: str) -> DataFrame:
    """Save a result under the checkpoint directory, where it outlives any workspace."""
    return _write(rows, make_scratch_path(rows.sparkSession, name), ())


def _write(rows: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write a new Parquet table and clean up its shuffle files, which are no longer needed."""
    spark = rows.sparkSession
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
    return spark.read.schema(rows.schema).parquet(path)
