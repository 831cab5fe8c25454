"""Row numbering and running aggregates for groups too large for a single task.

A window function sends each group to one task. Large groups are therefore range-partitioned, and
each partition gets its carry (the aggregate of the preceding partitions) from a lookup table with
one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    percentile,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName, constant
from millrace.plans.lineage import checkpoint_and_aggregate
from millrace.plans.partitions import repartition_by_range
from millrace.plans.skew import (
    find_hot_keys,
    join_lookup,
    repartition_by_salted_range,
    deduplicate_hot_rows,
)

# How a scan handles duplicate rows: assume they are rare, keep any number of them, or drop them.
DuplicateMode = Literal["rare", "keep", "drop"]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``, with a function to combine two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), include_current
    )


def running_max(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, greatest, include_current)


def running_min(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, least, include_current)


def prefix_scan(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str | None = None,
    running: Mapping[str, RunningAggregate] | None = None,
    *,
    copies: DuplicateMode = "rare",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a row index and running aggregates in ``order``, per ``by`` group or globally.

    ``position`` names the zero-based index column. Each ``running`` column may reference the index
    and earlier running columns. Without ``position``, ``order`` must have no ties.
    ``copies="drop"`` deduplicates without an extra shuffle, but requires ``order`` to consist of
    plain columns, ascending or descending.

    Hot keys are detected by sampling ``df``, or ``sized_by`` if given: a DataFrame that is cheaper
    to read and has about as many rows per group, or more.
    """
    running = running or {}
    if not by:
        return partitioned_prefix_scan(
            df, order, by, position, running, copies=copies, few_series=True
        )
    hot_keys = find_hot_keys(df if sized_by is None else sized_by, by)
    regular_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)
    if copies == "drop":
        regular_df = regular_df.repartition(*by).distinct()
    scanned_df = _windowed_prefix_scan(regular_df, order, by, position, running)
    if hot_keys is None:
        return scanned_df
    return scanned_df.unionByName(
        partitioned_prefix_scan(
            hot_df, order, by, position, running, copies=copies, few_series=hot_keys.few
        )
    )


def partitioned_prefix_scan(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str | None = None,
    running: Mapping[str, RunningAggregate] | None = None,
    *,
    copies: DuplicateMode = "rare",
    few_series: bool = False,
) -> DataFrame:
    """Like :func:`prefix_scan`, for groups that are known to be large.

    The carry table has at most one row per partition plus one per group. Set ``few_series`` to
    broadcast it when the number of groups is known to be bounded.
    """
    sorted_df, num_partitions = _sort_into_partitions(df, [*by, *order], copies)
    # Wrapping the group keys in a struct makes the join null-safe.
    scanned_df = sorted_df.withColumn(
        "_piece", struct(*by, "_block") if by else col("_block")
    )
    carry_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_carry_table(input_df: DataFrame, carry: Column) -> DataFrame:
        carry_df = input_df.groupBy("_piece", *by, "_block").agg(carry.alias("_carry"))
        return (broadcast(carry_df) if few_series else carry_df).select(
            "_piece", "_carry"
        )

    if position:
        offset = zeroifnull(F.sum(count("*")).over(carry_window)) - F.min("_row")
        scanned_df = scanned_df.join(build_carry_table(scanned_df, offset), "_piece")
        scanned_df = scanned_df.withColumn(position, expr("_row + _carry")).drop(
            "_carry"
        )
        order = [position]
    for i, (output_col, agg) in enumerate((running or {}).items()):
        carry_df = build_carry_table(
            scanned_df, agg.aggregate(agg.aggregate(agg.value)).over(carry_window)
        )
        if i == 0:
            scanned_df = scanned_df.repartitionById(max(1, num_partitions), "_block")
        local_agg = agg.over(Window.partitionBy("_block", *by).orderBy(*order))
        scanned_df = scanned_df.withColumn(output_col, local_agg).join(
            carry_df, "_piece"
        )
        combined = agg.combine(col("_carry"), col(output_col))
        scanned_df = scanned_df.withColumn(output_col, combined).drop("_carry")
    return scanned_df.drop("_piece", "_block", "_row")


def prefix_max(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    position: str,
    output_col: str,
    value: Column,
    *,
    copies: DuplicateMode = "rare",
) -> DataFrame:
    """Add a global zero-based index in ``order`` and the running maximum of ``value`` as a double.

    ``value`` may reference the index, and nulls are treated as negative infinity. The sort is the
    only shuffle of the rows. A window would need a second one, so each partition is scanned in
    place, starting from the row count and maximum of the preceding partitions.
    """
    sorted_df, num_partitions = _sort_into_partitions(df, order, copies)

    def collect_per_partition(
        input_df: DataFrame, aggregate: Column, default: float
    ) -> list[float]:
        results = dict(input_df.groupBy("_block").agg(aggregate).collect())
        return [
            results.get(partition_id, default) for partition_id in range(num_partitions)
        ]

    offsets = np.cumsum([0, *collect_per_partition(sorted_df, count("*"), 0)])
    offset = get(constant(offsets.tolist(), "array<long>"), "_block")
    indexed_df = sorted_df.withColumn(
        position, offset + col("_row") % _IDS_PER_PARTITION
    ).drop("_row")
    values_df = indexed_df.withColumn(
        output_col, coalesce(value.cast("double"), lit(-np.inf))
    )
    preceding_maxima = np.maximum.accumulate(
        [-np.inf, *collect_per_partition(values_df, F.max(output_col), -np.inf)]
    )
    col_index = values_df.columns.index(output_col)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_max = -np.inf
        for batch in batches:
            carry = np.maximum(
                current_max, preceding_maxima[batch["_block"].to_numpy()]
            )
            cumulative_max = np.maximum.accumulate(
                np.maximum(carry, batch[output_col].to_numpy())
            )
            current_max = cumulative_max[-1]
            yield batch.set_column(
                col_index, batch.field(col_index), pa.array(cumulative_max)
            )

    return values_df.mapInArrow(scan_partition, values_df.schema).drop("_block")


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_col: str = "rank",
    *,
    copies: DuplicateMode = "rare",
) -> DataFrame:
    """Sort a DataFrame of any size and number its rows from 1.

    The output partitions are globally ordered, as are any files written from them.
    """
    return prefix_scan(df, order, position=rank_col, copies=copies).withColumn(
        rank_col, col(rank_col) + 1
    )


def rank_top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows in ``order``, numbered from 1. Each task emits at most ``k``."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in ascending ``order``, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def compute_weighted_medians(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group, with ``weight`` as the frequency.

    Spark's percentile holds a group's values in memory, so hot keys use a prefix scan instead.
    """
    hot_keys = find_hot_keys(df, by)
    regular_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)
    medians_df = regular_df.groupBy(*by).agg(
        percentile(value_col, 0.5, col("weight")).alias("median")
    )
    if hot_keys is None:
        return medians_df
    totals_df = hot_df.groupBy(*by).agg(F.sum("weight").alias("_total"))
    running = {"_through": running_sum("weight")}
    scanned_df = partitioned_prefix_scan(
        hot_df, [value_col], by, running=running, few_series=hot_keys.few
    )
    # An odd total weight has one median row; with an even total the median may fall between two.
    midpoints_df = join_lookup(scanned_df, totals_df, by).filter(
        "2 * (_through - weight) <= _total AND _total <= 2 * _through"
    )
    return medians_df.unionByName(
        midpoints_df.groupBy(*by).agg(avg(value_col).alias("median"))
    )


def _sort_into_partitions(
    df: DataFrame, order: Sequence[ColumnOrName], copies: DuplicateMode
) -> tuple[DataFrame, int]:
    """Range-partition and sort ``df``, returning the result and the number of partitions.

    Adds the partition ID as ``_block`` and consecutive per-partition IDs as ``_row``. Checkpointing
    fixes the sampled range bounds and row IDs, so later passes and task retries see the same
    partitions.
    """
    if copies == "drop":
        partitioned_df = repartition_by_range(deduplicate_hot_rows(df), order)
    elif copies == "keep":
        partitioned_df = repartition_by_salted_range(df, order)
    else:
        partitioned_df = repartition_by_range(df, order)
    partitioned_df = partitioned_df.withColumn("_block", spark_partition_id())
    sorted_df = (
        partitioned_df.distinct() if copies == "drop" else partitioned_df
    ).sortWithinPartitions(*order)
    # Duplicates share a partition, so distinct() needs no shuffle; one would break the ordering.
    row_id_expr = """if(_block = spark_partition_id(), monotonically_increasing_id(),
                raise_error('dropping copies needs an order of plain columns')) AS _row"""
    return checkpoint_and_aggregate(
        sorted_df.selectExpr("*", row_id_expr), "max(_block) + 1"
    )


def _windowed_prefix_scan(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    position: str | None,
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    if position:
        df = df.withColumn(position, row_number().over(window).cast("bigint") - 1)
        window = window.orderBy(position)
    for output_col, agg in running.items():
        df = df.withColumn(output_col, agg.over(window))
    return df
