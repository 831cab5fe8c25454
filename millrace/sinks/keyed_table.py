"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from millrace.functions.columns import create_empty_df
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import broadcast_if_small
from millrace.plans.storage import commit, list_committed, get_file_count_and_size

DELETED = "_deleted"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"

# Lookups with up to this many values of the first key are pushed down to Parquet as an IN list.
_MAX_IN_LIST_VALUES = 256


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned snapshot and change directories under ``path``.

    An upsert writes only the changed rows. A directory is visible once its commit marker exists,
    so writes are atomic. Changes are compacted every ``compact_after`` upserts, which bounds the
    cost of a read. The snapshot is rewritten, range-partitioned by key, only once the changes
    reach half its size. Assumes a single writer at a time and non-null keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        dir_names = list_committed(self.spark, self.path)
        return int(dir_names[-1].split("-")[0]) if dir_names else -1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        ``matching`` holds some or all key columns and filters the table with a semi join. If it
        is small, the table is not shuffled, and row groups are pruned on the first key column.
        """
        active_dirs = self._live()
        if not active_dirs:
            return create_empty_df(self.spark, self.schema)
        lookup_keys = (
            None if matching is None else broadcast_if_small(matching.distinct())
        )
        key_filter = self._first_key_filter(lookup_keys)
        snapshot = self._load(active_dirs[:1], _SNAPSHOT, lookup_keys).filter(
            key_filter
        )
        if len(active_dirs) == 1:
            return snapshot
        changes = self._load(active_dirs[1:], _CHANGES, lookup_keys).filter(key_filter)
        return self._apply(
            snapshot,
            changes,
            self._latest(changes) if len(active_dirs) > 2 else changes,
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, self._next(version), _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, at most one per key. A true ``_deleted`` deletes the key."""
        version = self._next(version)
        active_dirs = self._live()
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        df = df.withColumn("_version", lit(version)).sortWithinPartitions(*self.keys)
        if not active_dirs:
            self.replace(df.filter(f"NOT {DELETED}"), version)
        elif len(active_dirs) <= self.compact_after:
            self._commit(df, version, _CHANGES)
        elif 2 * self._bytes(active_dirs[1:]) < self._bytes(active_dirs[:1]):
            changes = self._load(active_dirs[1:], _CHANGES, None)
            self._commit(
                self._latest(changes.union(df[changes.columns])), version, _MERGED
            )
        else:
            df = checkpoint(df)
            self.replace(self._apply(self.read(), df, df).orderBy(*self.keys), version)

    def superseded(self) -> list[str]:
        """List the directories that new reads no longer use, for a retention policy to expire."""
        dir_names = list_committed(self.spark, self.path)
        active_dirs = self._live()
        return [f"{self.path}/{name}" for name in dir_names if name not in active_dirs]

    def _live(self) -> list[str]:
        dir_names = _slice_from_latest(list_committed(self.spark, self.path), _SNAPSHOT)
        return dir_names[:1] + _slice_from_latest(dir_names[1:], _MERGED)

    def _bytes(self, dir_names: Sequence[str]) -> int:
        return sum(
            get_file_count_and_size(self.spark, f"{self.path}/{name}")[1]
            for name in dir_names
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return changes.withColumn("_age", row_number().over(latest_first)).filter(
            "_age = 1"
        )

    def _first_key_filter(self, lookup_keys: DataFrame | None) -> Column:
        if lookup_keys is None or self.keys[0] not in lookup_keys.columns:
            return lit(True)
        return build_pushdown_filter(lookup_keys, self.keys[0])

    def _next(self, version: int | None) -> int:
        current = self.version()
        if version is not None and version <= current:
            raise ValueError(
                f"{self.path} is at version {current}; cannot write {version}"
            )
        return current + 1 if version is None else version

    def _load(
        self, dir_names: Sequence[str], kind: str, lookup_keys: DataFrame | None
    ) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema(kind))
        df = reader.parquet(*(f"{self.path}/{name}" for name in dir_names))
        return (
            df
            if lookup_keys is None
            else df.join(lookup_keys, lookup_keys.columns, "semi")[df.columns]
        )

    def _apply(
        self, base: DataFrame, changes: DataFrame, latest: DataFrame
    ) -> DataFrame:
        unchanged = base.join(changes, list(self.keys), "anti").select(*base.columns)
        return unchanged.unionByName(
            latest.filter(f"NOT {DELETED}").select(*base.columns)
        )

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        schema = StructType.fromDDL(self._stored_schema(kind))
        commit(df.select(*schema.names).to(schema), self.path, f"{version:012d}-{kind}")

    def _stored_schema(self, kind: str) -> str:
        return self.schema + (
            f", {DELETED} boolean, _version bigint" if kind != _SNAPSHOT else ""
        )


def build_pushdown_filter(df: DataFrame, name: str) -> Column:
    """Build an IN or BETWEEN predicate covering a column's values, to prune Parquet row groups."""
    first_rows = df.select(name).orderBy(name).take(_MAX_IN_LIST_VALUES + 1)
    if len(first_rows) <= _MAX_IN_LIST_VALUES:
        return col(name).isin(sorted({row[name] for row in first_rows}))
    return col(name).between(first_rows[0][name], df.orderBy(desc(name)).first()[name])


def _slice_from_latest(dir_names: list[str], kind: str) -> list[str]:
    return dir_names[
        max((i for i, name in enumerate(dir_names) if name.endswith(kind)), default=0) :
    ]
