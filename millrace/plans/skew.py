"""Hot key detection and skew joins that avoid shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from millrace.plans import limits
from millrace.plans.lineage import checkpoint_and_aggregate, stage_as_parquet
from millrace.plans.partitions import (
    SHUFFLE_PARTITIONS_KEY,
    repartition_by_range,
    estimate_range_partitions,
)

# Expected sample size for a key exactly at the hot key threshold. The probability of missing a
# key with twice as many rows is below 1e-9.
_SAMPLED_ROWS_PER_HOT_KEY = 64

_HOT_KEY_CORE_FRACTION = 0.25


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by hash.

    Hash collisions are harmless: both keys are treated as hot. DataFrames split with the same
    instance must have matching key column types.
    """

    columns: Sequence[str]
    hashes: list[int] | DataFrame

    @property
    def few(self) -> bool:
        """Whether the number of keys is within ``spark.millrace.listedHotKeys``."""
        return isinstance(self.hashes, list)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into cold-key and hot-key DataFrames, in that order."""
        hashed_df = rows.withColumn("_key_hash", xxhash64(*self.columns))
        if self.few:
            is_hot = F.expr(f"_key_hash IN ({', '.join(f'{h}L' for h in self.hashes)})")
            parts = hashed_df.filter(~is_hot), hashed_df.filter(is_hot)
        else:
            parts = (
                hashed_df.join(self.hashes, "_key_hash", how)
                for how in ("anti", "semi")
            )
        cold_df, hot_df = (part.drop("_key_hash") for part in parts)
        return cold_df, hot_df


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns, returning ``None`` if there are none.

    A key is hot if its rows exceed task memory or make up a large fraction of one core's workload.
    Sampling only determines which plan handles a key; every row is still processed.
    """
    threshold, max_listed = limits.HOT_KEY_ROWS.of(rows), limits.MAX_LISTED_HOT_KEYS.of(
        rows
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    observation = Observation()
    sample = rows.select(*keys).sample(fraction=fraction, seed=0)
    count_expr = F.expr(f"count(*) / {fraction}D AS size")
    key_counts = (
        sample.observe(observation, count_expr)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(count_expr)
    )
    candidates = (
        key_counts.filter(f"size >= {threshold}")
        .orderBy(desc("size"))
        .take(max_listed + 1)
    )
    if not candidates:
        return None

    rows_per_core = (
        observation.get["size"] / rows.sparkSession.sparkContext.defaultParallelism
    )
    threshold = max(
        threshold,
        min(_HOT_KEY_CORE_FRACTION * rows_per_core, limits.MAX_KEY_ROWS.of(rows)),
    )
    hot_hashes = [
        key_hash
        for key_hash, estimated_rows in candidates
        if estimated_rows >= threshold
    ]
    if len(hot_hashes) > max_listed:
        return HotKeys(
            keys,
            stage_as_parquet(
                key_counts.filter(f"size >= {threshold}").drop("size"), "hot-keys"
            ),
        )
    return HotKeys(keys, hot_hashes) if hot_hashes else None


def deduplicate_hot_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate only the rows that have enough duplicates to overload a task."""
    hot_keys = find_hot_keys(rows, rows.columns)
    if hot_keys is None:
        return rows
    cold_df, hot_df = hot_keys.split(rows)
    return cold_df.unionByName(hot_df.distinct())


def repartition_by_salted_range(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`repartition_by_range`, but salt heavily duplicated rows to span partitions."""
    hot_keys = find_hot_keys(rows, rows.columns)
    if hot_keys is None:
        return repartition_by_range(rows, order_by)
    # Distribute duplicates round-robin, then salt them with their partition id. Set the partition
    # count explicitly: duplicates compress so well that AQE would coalesce their ranges again.
    num_partitions = max(
        estimate_range_partitions(rows),
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    cold_df, hot_df = hot_keys.split(rows)
    rebalanced_df = cold_df.unionByName(hot_df.repartition(num_partitions))
    salted_df = rebalanced_df.withColumn("_task", spark_partition_id())
    return salted_df.repartitionByRange(num_partitions, *order_by, "_task").drop(
        "_task"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the measured size is within the limit."""
    checkpointed_df, can_broadcast = _checkpoint_and_check_broadcast(rows)
    return broadcast(checkpointed_df) if can_broadcast else checkpointed_df


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames where ``left`` may have hot keys (inner, left, semi or anti).

    Hot-key rows are joined without a shuffle by broadcasting their matches from ``right``, if small
    enough. This also keeps identical rows distributed, which a salt derived from the row cannot do.
    """
    hot_keys = find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    right, hot_right = hot_keys.split(_align_key_types(right, left, keys))
    left, hot_left = hot_keys.split(left)
    hot_joined = hot_left.join(broadcast_if_small(hot_right), list(keys), how)
    return left.join(right, list(keys), how).unionByName(hot_joined)


def skew_join_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames where either side may have hot keys."""
    hot_keys = find_hot_keys(right, keys)
    if hot_keys is None:
        return join_skewed(left, right, keys)
    left, hot_left = hot_keys.split(_align_key_types(left, right, keys))
    right, hot_right = hot_keys.split(right)
    hot_joined = hot_right.join(broadcast_if_small(hot_left), list(keys))
    return join_skewed(left, right, keys).unionByName(hot_joined)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a lookup table, falling back to :func:`join_skewed` if it is too large."""
    checkpointed_df, can_broadcast = _checkpoint_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(broadcast(checkpointed_df), list(keys), how)
    return join_skewed(rows, checkpointed_df, keys, how)


def _align_key_types(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast join keys to the types in ``reference_df``, dropping rows with failed or lossy casts."""
    for key in keys:
        target_type = reference_df.schema[key].dataType
        if rows.schema[key].dataType != target_type:
            cast_key = col(key).try_cast(target_type)
            rows = rows.filter(cast_key == col(key)).withColumn(key, cast_key)
    return rows


def _checkpoint_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    row_size_expr = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    checkpointed_df, size_bytes = checkpoint_and_aggregate(
        rows, f"sum(8L + {row_size_expr})"
    )
    return checkpointed_df, size_bytes <= limits.MAX_BROADCAST_BYTES.of(rows)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 + coalesce(8L * array_size({expr}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        return f"8 + coalesce(octet_length(to_json({expr})), 0)"
    return "8"
