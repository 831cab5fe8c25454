"""Distributed k-means with caller-supplied initial centres.

Spark ML's implementation does not accept initial centres, has no integer mode and leaves
tie-breaking undefined. Here each iteration is a single pass: tasks compute cluster statistics for
their cached points, and only the per-cluster sums are collected.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from millrace.functions.columns import ColumnOrName
from millrace.operators import lloyd
from millrace.operators.lloyd import (
    ClusterStatsFn,
    KMeansModel,
    StoppingCriteria,
    ClusterStats,
)
from millrace.operators.ordering import prefix_scan
from millrace.plans import limits
from millrace.plans.batches import create_small_dataframe
from millrace.plans.lineage import checkpoint_and_aggregate, compute_fingerprint
from millrace.plans.storage import glob_paths, read_text, write_text

_STATS_SCHEMA = "model bigint, slot bigint, whole bigint, real double"

log = logging.getLogger(__name__)


def with_nearest_centre(
    df: DataFrame, centres: np.ndarray, vector_col: ColumnOrName = "vector"
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``squared_distance``; ties use the lowest ID."""

    @arrow_udf("cluster_id int, squared_distance double")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        nearest = lloyd.find_nearest_centres(
            vectors.flatten().to_numpy().reshape(-1, centres.shape[1]), centres
        )
        return pa.StructArray.from_arrays(nearest, ["cluster_id", "squared_distance"])

    return df.withColumn("_nearest", assign_clusters(vector_col)).select(
        *df.columns, "_nearest.*"
    )


def collect_centres(df: DataFrame, order_col: str, dimensions: int) -> np.ndarray:
    """Collect the ``vector`` column as a matrix, one row per centre, sorted by ``order_col``."""
    vectors = [vector for _, vector in sorted(df.select(order_col, "vector").collect())]
    return np.array(vectors).reshape(-1, dimensions)


def stride_centres(points: DataFrame, key: str, k: int, dimensions: int) -> np.ndarray:
    """Select as centres the points at positions ``i * (n div k)``, sorted by a unique ``key``."""
    indexed_df = prefix_scan(points.select(key), [key], position="place")
    stride = indexed_df.count() // k
    positions = [i * stride for i in range(k)]
    key_by_pos = dict(
        indexed_df.filter(col("place").isin(positions)).select("place", key).collect()
    )
    selected_df = points.filter(col(key).isin(list(key_by_pos.values())))
    vector_by_key = dict(selected_df.select(key, "vector").collect())
    return np.array(
        [vector_by_key[key_by_pos[p]] for p in positions if key_by_pos]
    ).reshape(-1, dimensions)


def fit(
    points: DataFrame,
    initial_centres: np.ndarray,
    criteria: StoppingCriteria,
    checkpoint_dir: str | None = None,
) -> KMeansModel:
    """Fit one model to a ``vector`` column with an optional integer ``weight``.

    Integer initial centres produce integer means. If ``checkpoint_dir`` is set, every iteration is
    saved there, and an interrupted run with the same points and options resumes from the latest.
    """
    with _cache_point_blocks(
        points.withColumn("model", lit(0)), initial_centres
    ) as stats_fn:
        return _fit_with_checkpoints(
            points, stats_fn, initial_centres, criteria, checkpoint_dir
        )


def fit_histogram(
    histogram_df: DataFrame,
    initial_centres: np.ndarray,
    criteria: StoppingCriteria,
    checkpoint_dir: str | None = None,
) -> KMeansModel:
    """Like :func:`fit`, for points pre-aggregated into ``vector, weight`` bins.

    Billions of integer points often reduce to a few thousand bins. Histograms within
    ``MAX_COLLECTED_ROWS`` are fitted on the driver to avoid a Spark job per iteration.
    """
    max_rows = limits.MAX_COLLECTED_ROWS.of(histogram_df)
    rows = histogram_df.select("vector", "weight").take(max_rows + 1)
    if len(rows) > max_rows:
        return fit(histogram_df, initial_centres, criteria, checkpoint_dir)
    vectors = np.array([row.vector for row in rows], initial_centres.dtype).reshape(
        -1, initial_centres.shape[1]
    )
    weights = np.array([row.weight for row in rows], np.int64)
    return _fit_with_checkpoints(
        histogram_df,
        lloyd.make_local_stats_fn(vectors, weights),
        initial_centres,
        criteria,
        checkpoint_dir,
    )


def fit_per_model(
    points: DataFrame,
    initial_centres: Mapping[int, np.ndarray],
    criteria: StoppingCriteria,
) -> dict[int, KMeansModel]:
    """Fit one model per value of the ``model`` column, sharing each pass over the points."""
    with _cache_point_blocks(points, next(iter(initial_centres.values()))) as stats_fn:
        models = {
            model_id: KMeansModel.at(centres)
            for model_id, centres in initial_centres.items()
        }
        return lloyd.fit_models(models, stats_fn, criteria)


def model_to_df(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Convert a fitted model to a DataFrame with one row per centre."""
    vector_type = f"array<{_infer_sql_type(model.centres)}>"
    schema = (
        f"cluster_id int, centre {vector_type}, previous_centre {vector_type}, n_points bigint, "
        "squared_error double, rounds int, last_shift double"
    )
    clusters = zip(
        model.centres, model.previous, model.tally.sizes, model.tally.squared_errors
    )
    rows = [
        (i, *cluster, model.iterations, model.shift)
        for i, cluster in enumerate(clusters)
    ]
    return create_small_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class IterationCheckpoints:
    """Stores each iteration's centres and total shift in a small JSON file."""

    spark: SparkSession
    folder: str

    def record(self, model: KMeansModel) -> None:
        state = {
            "iteration": model.iterations,
            "shift": model.shift,
            "centres": model.centres.tolist(),
            "previous": model.previous.tolist(),
        }
        log.info("iteration %(iteration)d moved by %(shift)g to %(centres)s", state)
        path = f"{self.folder}/iteration-{model.iterations:06d}.json"
        write_text(self.spark, path, json.dumps(state) + "\n")

    def latest(self, initial_model: KMeansModel) -> KMeansModel:
        """Load the latest fully written checkpoint, falling back to ``initial_model``."""
        for path in reversed(glob_paths(self.spark, f"{self.folder}/iteration-*.json")):
            try:
                state = json.loads(read_text(self.spark, path))
            except json.JSONDecodeError:
                continue
            centres, previous = (
                np.array(state[key], initial_model.centres.dtype).reshape(
                    initial_model.centres.shape
                )
                for key in ("centres", "previous")
            )
            return KMeansModel(centres, previous, state["iteration"])
        return initial_model


def _fit_with_checkpoints(
    points: DataFrame,
    stats_fn: ClusterStatsFn,
    initial_centres: np.ndarray,
    criteria: StoppingCriteria,
    checkpoint_dir: str | None,
) -> KMeansModel:
    if checkpoint_dir is None:
        return lloyd.fit_models(
            {0: KMeansModel.at(initial_centres)}, stats_fn, criteria
        )[0]
    run_id = compute_fingerprint(points, initial_centres.tolist(), criteria)
    checkpoints = IterationCheckpoints(
        points.sparkSession, f"{checkpoint_dir}/run-{run_id}"
    )
    return lloyd.fit_models(
        {0: checkpoints.latest(KMeansModel.at(initial_centres))},
        stats_fn,
        criteria,
        checkpoints.record,
    )[0]


@contextmanager
def _cache_point_blocks(
    points: DataFrame, like: np.ndarray
) -> Iterator[ClusterStatsFn]:
    """Cache the points as packed matrices and yield a function that computes cluster statistics.

    Packing lets NumPy read the points without converting them on every pass. Blocks lost to an
    executor failure are reloaded from the checkpoint.
    """
    typed_df = points.selectExpr(
        "bigint(model)",
        f"CAST(vector AS array<{_infer_sql_type(like)}>)",
        "bigint(weight)" if "weight" in points.columns else "1L",
    )
    packed_df = typed_df.mapInArrow(
        _pack_point_blocks, "model bigint, vectors binary, weights binary"
    )
    blocks, max_partition_id = checkpoint_and_aggregate(
        packed_df, "max(spark_partition_id())"
    )
    try:
        yield partial(_aggregate_cluster_stats, blocks.persist(), max_partition_id + 1)
    finally:
        blocks.unpersist()


def _aggregate_cluster_stats(
    blocks: DataFrame, tasks: int, models: Mapping[int, np.ndarray]
) -> dict[int, ClusterStats]:
    """Compute each model's cluster statistics in a single pass.

    Per-task results are aggregated in Spark first if they could exceed ``MAX_COLLECTED_ROWS``.
    """
    totals = {
        model_id: ClusterStats.zero(centres) for model_id, centres in models.items()
    }
    active_df = blocks.filter(f"model IN ({', '.join(map(str, models))})")
    stats_df = active_df.mapInArrow(
        partial(_compute_block_stats, models), _STATS_SCHEMA
    )
    rows_per_task = sum(field.size for stats in totals.values() for field in stats)
    if tasks * rows_per_task > limits.MAX_COLLECTED_ROWS.of(blocks):
        stats_df = stats_df.groupBy("model", "slot").sum("whole", "real")

    model_ids, slots, int_values, float_values = (
        column.to_numpy() for column in stats_df.toArrow().columns
    )
    for model_id, indices in _group_row_indices(model_ids):
        totals[model_id] = totals[model_id].plus_figures(
            slots[indices], int_values[indices], float_values[indices]
        )
    return totals


def _pack_point_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = batch[1].flatten().to_numpy().reshape(len(batch), -1)
        weights = batch[2].to_numpy()
        blocks = [
            {
                "model": model_id,
                "vectors": vectors[indices].tobytes(),
                "weights": weights[indices].tobytes(),
            }
            for model_id, indices in _group_row_indices(batch[0].to_numpy())
        ]
        yield pa.RecordBatch.from_pylist(blocks)


def _compute_block_stats(
    models: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, ClusterStats] = {}
    for block in (block for batch in batches for block in batch.to_pylist()):
        model_id = block["model"]
        centres = models[block["model"]]
        points = np.frombuffer(block["vectors"], centres.dtype).reshape(
            -1, centres.shape[1]
        )
        block_stats = lloyd.tally(
            points, np.frombuffer(block["weights"], np.int64), centres
        )
        totals[model_id] = (
            ClusterStats(*map(np.add, totals[model_id], block_stats))
            if model_id in totals
            else block_stats
        )
    for model_id, stats in totals.items():
        slots, int_values, float_values = stats.figures()
        model_ids = np.full(len(slots), model_id)
        yield pa.record_batch(
            {
                "model": model_ids,
                "slot": slots,
                "whole": int_values,
                "real": float_values,
            }
        )


def _group_row_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sort_indices = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[sort_indices], return_index=True)
    return zip(unique_keys.tolist(), np.split(sort_indices, group_starts[1:]))


def _infer_sql_type(centres: np.ndarray) -> str:
    return "bigint" if np.issubdtype(centres.dtype, np.integer) else "double"
