"""An append-only table with idempotent writes, so replayed batches are not duplicated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import create_empty_df
from millrace.plans.storage import commit, list_committed


@dataclass(frozen=True)
class BatchLog:
    """A log that commits each batch to its own Parquet directory under ``path``."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the committed rows."""
        if not list_committed(self.spark, self.path, _format_batch_name(batch_id)):
            commit(df, self.path, _format_batch_name(batch_id))
        return self._load([_format_batch_name(batch_id)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id less than ``before``."""
        batch_names = list_committed(self.spark, self.path)
        return self._load(
            [
                name
                for name in batch_names
                if before is None or name < _format_batch_name(before)
            ]
        )

    def _load(self, batch_names: list[str]) -> DataFrame:
        if not batch_names:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in batch_names)
        )


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"
