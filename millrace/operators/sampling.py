"""Deterministic hash-based sampling.

Rows are selected by a seeded hash of their key. Samples are therefore independent of row order and
partitioning, retried tasks select the same rows, and duplicates do not make a row more likely to be
selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.errors import InputError
from millrace.functions.columns import ColumnOrName
from millrace.operators.ordering import rank_top_k
from millrace.plans.lineage import checkpoint
from millrace.plans.partitions import estimate_shuffle_partitions
from millrace.plans.skew import deduplicate_hot_rows

# Candidate rows to select per requested row, to allow for duplicates.
_OVERSAMPLING_FACTOR = 4


def sample_fraction(
    df: DataFrame, keys: Sequence[ColumnOrName], fraction: float, seed: int = 42
) -> DataFrame:
    """Sample each key with probability ``fraction`` and return all rows for the sampled keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1: {fraction}")
    return df.filter(_uniform_hash(keys, seed) < fraction)


def sample_exact(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = 42
) -> DataFrame:
    """Sample exactly ``n`` distinct rows, or all of them if there are fewer.

    Rows with the same key must be identical. The candidates with the lowest hashes are selected
    without a shuffle. The full input is deduplicated only if the candidates contain too many
    duplicates; both paths give the same result.
    """
    order_by = [_sampling_hash(keys, seed), *keys]
    oversampled = checkpoint(
        df.orderBy(*order_by).limit(_OVERSAMPLING_FACTOR * n).distinct()
    )
    candidates = oversampled if oversampled.count() >= n else df.distinct()
    return candidates.orderBy(*order_by).limit(n)


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = 7
) -> DataFrame:
    """Draw ``n`` independent samples from the distinct rows, indexed by a zero-based ``draw_no``.

    Each row is modelled as an independent Poisson process. Exponential inter-arrival times are
    memoryless, so each successive arrival is a uniform draw over the rows. The first ``n``
    arrivals can only come from the ``n`` rows with the earliest first arrival, so the input does
    not need to be counted or indexed. This generates ``n * n`` intermediate rows, which suits
    sample sizes up to a few thousand.
    """
    candidates = sample_exact(df, keys, n, seed)
    arrivals = candidates.withColumn("_ring", explode(sequence(lit(1), lit(n))))
    first_uniform = when(expr("_ring = 1"), _uniform_hash(keys, seed))
    interarrival = -log1p(
        -first_uniform.otherwise(_uniform_hash([*keys, "_ring"], seed))
    )
    arrivals = arrivals.withColumn(
        "_time", F.sum(interarrival).over(Window.partitionBy(*keys).orderBy("_ring"))
    )
    draws = rank_top_k(arrivals, ["_time", *keys], n, "draw_no")
    return draws.select(expr("draw_no - 1 AS draw_no"), *df.columns)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    groups: Sequence[object],
    sample_size: int,
    seed: int = 42,
    strict: bool = False,
) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` distinct rows, split equally across ``groups``.

    ``groups`` lists the values of ``group_col`` to sample. An undersized group contributes all its
    rows, or raises :class:`InputError` in strict mode. As in :func:`sample_exact`, the full input
    is deduplicated only if a group's candidates contain too many duplicates.
    """
    quota, remainder = divmod(sample_size, len(groups))
    if remainder:
        raise ValueError(
            f"{len(groups)} groups do not divide a sample of {sample_size}"
        )
    eligible = df.filter(col(group_col).isin(*groups))
    candidate_limit = _OVERSAMPLING_FACTOR * quota
    candidates = checkpoint(
        _sample_n_per_group(eligible, keys, group_col, candidate_limit, seed)
    )
    count_exprs = count("*"), size(collect_set(struct(*keys)))
    group_counts = {
        group: counts
        for group, *counts in candidates.groupBy(group_col).agg(*count_exprs).collect()
    }
    distinct_counts = {
        group: n_distinct for group, (_, n_distinct) in group_counts.items()
    }
    if any(
        n == candidate_limit and n_distinct < quota
        for n, n_distinct in group_counts.values()
    ):
        candidates = checkpoint(
            _sample_n_per_group(eligible.distinct(), keys, group_col, quota, seed)
        )
        distinct_counts = dict(candidates.groupBy(group_col).count().collect())

    undersized_groups = [
        group for group in groups if distinct_counts.get(group, 0) < quota
    ]
    if strict and undersized_groups:
        raise InputError(
            f"fewer than {quota} rows have the {group_col} {undersized_groups}"
        )
    return _sample_n_per_group(
        candidates.repartition(group_col).distinct(), keys, group_col, quota, seed
    )


def _sample_n_per_group(
    df: DataFrame, keys: Sequence[str], group_col: str, n: int, seed: int
) -> DataFrame:
    """Select each group's ``n`` lowest-hash rows without shuffling a whole group to one task.

    Spark pushes small rank limits below the shuffle. For larger limits, each group is salted and
    the limit is first applied per salt bucket.
    """
    windows = [Window.partitionBy(group_col).orderBy(_sampling_hash(keys, seed), *keys)]
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = deduplicate_hot_rows(df)
        salt = pmod(F.hash(*keys), estimate_shuffle_partitions(df, all_cores=True))
        windows.insert(0, windows[0].partitionBy(group_col, salt))
    for window in windows:
        df = df.withColumn("_draw", row_number().over(window)).filter(f"_draw <= {n}")
    return df.drop("_draw")


def _sampling_hash(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a seeded 53-bit hash of the keys, which a double can represent exactly."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11)


def _uniform_hash(keys: Sequence[ColumnOrName], seed: int) -> Column:
    return _sampling_hash(keys, seed) / 2.0**53
