"""Approximate nearest neighbour search by inner product over learned partitions.

A classifier (see ``routing``) assigns each vector to one partition and routes each query to its
most probable partitions, where candidates are ranked exactly. The number of probes required depends
on the data, so it is calibrated against a brute-force search.

Vectors are rows of ``vec_id`` and ``embedding``. A row is ignored if its id or vector is null, or
if the vector is all zeros or has a null or non-finite component. Short vectors are zero-padded, and
rows are deduplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from millrace.functions.columns import constant, create_empty_df
from millrace.llm.arrays import to_list_array, lengths_to_offsets, expand_ranges
from millrace.llm.routing import Router, train_router
from millrace.plans.workspace import keep

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, partition int"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"

_SCORES_PER_BATCH = 1 << 20
_MIN_PARTITIONS = 64
_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class VectorIndex:
    """Stored vectors with their ``partition``, the size of each partition, and the router."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router | None


def build_index(
    vectors: DataFrame,
    partitions: int | None = None,
    sample_size: int = 8_192,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors using a router trained on at most ``sample_size`` of them.

    ``partitions`` defaults to the square root of the vector count, capped to leave 32 sampled
    vectors per partition, but never below 64.
    """
    valid_vectors = _filter_valid_vectors(vectors).dropDuplicates(["vec_id"])
    count, dimensions = (
        _filter_valid_vectors(vectors)
        .agg(F.count("*"), F.max(array_size("embedding")))
        .first()
    )
    if not count:
        return VectorIndex(
            valid_vectors.withColumn("partition", lit(0)), np.zeros(0, np.int64), None
        )
    if partitions is None:
        target_partitions = min(
            math.isqrt(count), sample_size // _SAMPLES_PER_PARTITION
        )
        partitions = max(_MIN_PARTITIONS, target_partitions)

    sample = _to_matrix(_sample(vectors, sample_size, seed)["embedding"], dimensions)
    # Deduplicate the sample: identical vectors only match each other and add no training signal.
    router = train_router(np.unique(sample, axis=0), partitions, seed)

    @arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.ranking(_to_matrix(embeddings, dimensions))[:, 0], pa.int32()
        )

    indexed_vectors = keep(
        valid_vectors.withColumn("partition", assign_partition("embedding")),
        "vector-index",
    )
    return VectorIndex(
        indexed_vectors, _count_by_partition(indexed_vectors, partitions), router
    )


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    sample_size: int = 256,
    seed: int = 1,
) -> np.ndarray:
    """Estimate recall@k for 1, 2, ... probes from at most ``sample_size`` queries.

    The ground truth comes from a single brute-force scan of the index.
    """
    sample = _sample(queries, sample_size, seed)
    query_ids, row_indices = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    if index.router is None or not len(query_ids):
        return np.ones(1)
    query_matrix = _to_matrix(sample["embedding"], index.router.dimensions)[row_indices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbours(query_ids, query_matrix, batch, k)

    ground_truth = _select_top_k(
        index.rows.mapInArrow(scan, _CANDIDATE_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(1)
    partition_ranks = np.argsort(index.router.ranking(query_matrix), axis=1)
    hit_ranks = partition_ranks[
        np.searchsorted(query_ids, ground_truth["query_id"]),
        ground_truth["partition"].to_numpy(),
    ]
    return np.cumsum(np.bincount(hit_ranks, minlength=len(index.sizes))) / len(
        hit_ranks
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    probes: int | None = None,
    recall: float = 0.97,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A query
    never matches its own id. Each query searches ``probes`` partitions, or more if those contain
    too few vectors. The default is the fewest that reach ``recall`` in :func:`recall_by_probes`.

    Each partition's vectors and queries are split into blocks of about ``block_values`` values,
    which spreads a skewed partition across many tasks.
    """
    router, sizes = index.router, index.sizes
    if router is None:
        return create_empty_df(queries.sparkSession, _RANKED_SCHEMA)
    if probes is None:
        probes = 1 + int(np.searchsorted(recall_by_probes(index, queries, k), recall))

    @arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(embeddings, router.dimensions))
        ranked_sizes = sizes[ranking]
        probe_mask = (
            (np.arange(len(sizes)) < probes)
            | (ranked_sizes.cumsum(1) - ranked_sizes <= k)
        ) & (ranked_sizes > 0)
        return to_list_array(
            ranking[probe_mask].astype(np.int32), lengths_to_offsets(probe_mask.sum(1))
        )

    routed = (
        _filter_valid_vectors(queries)
        .dropDuplicates(["vec_id"])
        .withColumn("route", route("embedding"))
    )
    query_probes = keep(routed, "routes").select(
        "vec_id", "embedding", explode("route")
    )
    query_probes = query_probes.toDF("vec_id", "embedding", "partition")

    def count_blocks(row_counts: np.ndarray) -> Column:
        block_counts = np.maximum(1, -(-row_counts * router.dimensions // block_values))
        return get(constant(block_counts.tolist(), "array<long>"), "partition")

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_block_col: str,
        num_other_blocks: Column,
    ):
        bucketed = df.withColumn(block_col, pmod(xxhash64("vec_id"), num_blocks))
        replicated = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), num_other_blocks - 1))
        )
        return replicated.groupBy("partition", "query_block", "block")

    def rank_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_matrix = _to_matrix(tile_queries["embedding"], router.dimensions)
        return pa.Table.from_batches(
            _find_nearest_neighbours(
                tile_queries["vec_id"].to_numpy(), query_matrix, candidates, k
            )
        )

    query_blocking = "query_block", count_blocks(
        _count_by_partition(query_probes, len(sizes))
    )
    index_blocking = "block", count_blocks(sizes)
    cogrouped = group_by_tile(query_probes, *query_blocking, *index_blocking).cogroup(
        group_by_tile(index.rows, *index_blocking, *query_blocking)
    )
    neighbours = _select_top_k(cogrouped.applyInArrow(rank_tile, _CANDIDATE_SCHEMA), k)
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        _filter_valid_vectors(vectors)
        .orderBy(xxhash64("vec_id", lit(seed)))
        .limit(size)
        .toArrow()
    )


def _count_by_partition(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(partitions)], np.int64
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros(len(lengths) * width)
    matrix[expand_ranges(np.arange(len(lengths)) * width, lengths)] = (
        embeddings.flatten()
    )
    return matrix.reshape(-1, width)[:, :dimensions]


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.RecordBatch | pa.Table,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of ``candidates`` for each query, always in at least one batch.

    A matrix product shortlists the candidates. Its rounding error depends on a vector's position
    in the matrix, so scores are recomputed in dimension order to make equal vectors tie exactly.
    """
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["embedding"], queries.shape[1])
    tolerance = (
        4 * queries.shape[1] * np.finfo(float).eps * np.abs(vectors).max(initial=0)
    )
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(vectors)))
    for start in range(0, max(1, len(queries)), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        candidate_mask = batch_ids[:, None] != vec_ids
        if len(vectors) > k:
            approx_scores = np.where(candidate_mask, batch @ vectors.T, -np.inf)
            thresholds = np.partition(approx_scores, -k, axis=1)[
                :, -k
            ] - tolerance * np.abs(batch).sum(1)
            candidate_mask &= approx_scores >= thresholds[:, None]
        query_idx, vector_idx = np.nonzero(candidate_mask)
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(batch.T, vectors.T):
            scores += query_values[query_idx] * vector_values[vector_idx]
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.record_batch(
            {
                "query_id": batch_ids[query_idx[top_k]],
                "vec_id": vec_ids[vector_idx[top_k]],
                "score": scores[top_k],
                "partition": candidates["partition"].to_numpy()[vector_idx[top_k]],
            }
        )
