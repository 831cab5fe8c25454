"""NumPy implementation of Lloyd's k-means algorithm and its stopping criteria.

Cluster statistics are computed independently per block and are additive, so the same code handles
both a small image in one task and a distributed table. Integer points produce integer centres.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# Number of distances computed per chunk; small enough to fit in the CPU cache.
_DISTANCES_PER_CHUNK = 1 << 15

# Multiples of these steps sum without rounding error for up to about a billion colours.
_COARSE_STEP, _FINE_STEP = 2.0**-22, 2.0**-46


class ClusterStats(NamedTuple):
    """Weighted sums over the points assigned to each cluster."""

    sizes: np.ndarray
    sums: np.ndarray
    squared_errors: np.ndarray
    signal: np.ndarray
    noise: np.ndarray

    @classmethod
    def zero(cls, centres: np.ndarray) -> ClusterStats:
        """Return zero-initialized statistics for the given centres."""
        k = len(centres)
        return cls(
            np.zeros(k, np.int64),
            np.zeros_like(centres),
            np.zeros(k),
            *np.zeros((2, 2, k)),
        )

    def figures(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten to slot, integer and float arrays. Integers are kept separate to stay exact."""
        int_values, float_values = (
            np.concatenate(
                [
                    (field.ravel() * (field.dtype == dtype)).astype(dtype)
                    for field in self
                ]
            )
            for dtype in (np.int64, np.float64)
        )
        return np.arange(len(int_values)), int_values, float_values

    def plus_figures(
        self, slots: np.ndarray, int_values: np.ndarray, float_values: np.ndarray
    ) -> ClusterStats:
        """Return the sum of these statistics and any number of :meth:`figures` outputs."""
        fields = [field.copy() for field in self]
        offset = 0
        for field in fields:
            mask = (slots >= offset) & (slots < offset + field.size)
            values = int_values if field.dtype == np.int64 else float_values
            np.add.at(field.reshape(-1), slots[mask] - offset, values[mask])
            offset += field.size
        return ClusterStats(*fields)

    @property
    def snr(self) -> float:
        """Signal-to-noise ratio: summed point norms over summed distances to assigned centres."""
        noise = self.noise.sum()
        return float(self.signal.sum() / noise) if noise else math.inf


@dataclass(frozen=True)
class KMeansModel:
    """State of a k-means fit. Once fitted, ``tally`` holds the final cluster statistics."""

    centres: np.ndarray
    previous: np.ndarray | None = None
    iterations: int = 0
    tally: ClusterStats | None = None

    @classmethod
    def at(cls, centres: np.ndarray) -> KMeansModel:
        """Create an unfitted model from initial centres, cast to int64 or float64."""
        return cls(
            centres.astype(
                np.int64 if np.issubdtype(centres.dtype, np.integer) else np.float64
            )
        )

    @property
    def shift(self) -> float:
        """Sum of squared centre displacements in the last iteration."""
        if self.previous is None:
            return math.inf
        return float(np.square(self.centres - self.previous, dtype=np.float64).sum())

    def moved(self, stats: ClusterStats) -> KMeansModel:
        """Return a model with each non-empty cluster's centre updated to its mean.

        Integer means are truncated toward zero.
        """
        centres = self.centres.copy()
        non_empty = stats.sizes > 0
        sums = stats.sums[non_empty]
        sizes = stats.sizes[non_empty, None]
        is_integer = centres.dtype == np.int64
        centres[non_empty] = (
            np.sign(sums) * (abs(sums) // sizes) if is_integer else sums / sizes
        )
        return KMeansModel(centres, self.centres, self.iterations + 1)


@dataclass(frozen=True)
class StoppingCriteria:
    """Fitting stops when any configured condition is met or the centres no longer change."""

    shift_below: float = 0.0
    snr_at_least: float | None = None
    max_iterations: int | None = None

    def is_met(self, model: KMeansModel, stats: ClusterStats) -> bool:
        if model.iterations == 0:
            return False
        shift = model.shift
        if math.isnan(shift):
            raise ValueError("k-means cannot converge on points that are not finite")
        return (
            shift == 0
            or shift < self.shift_below
            or (self.snr_at_least is not None and stats.snr >= self.snr_at_least)
            or (
                self.max_iterations is not None
                and model.iterations >= self.max_iterations
            )
        )


ClusterStatsFn = Callable[[Mapping[int, np.ndarray]], Mapping[int, ClusterStats]]


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (the lowest on a tie) and squared distance.

    Most points are assigned with a matrix product. Where rounding error could affect the result,
    squared differences are summed per axis, so the output always matches the direct formula.
    """
    points = points.astype(np.float64, copy=False)
    centres = centres.astype(np.float64, copy=False)
    squared_norms = np.square(centres).sum(axis=1)
    rel_tolerance = 16 * (points.shape[1] + 2) * np.finfo(np.float64).eps
    # Multiplying by a point's 0/1 candidate mask gives the candidate count and, if it is 1, the index.
    count_and_index = np.stack([np.ones(len(centres)), np.arange(len(centres))]).astype(
        np.float32
    )
    cluster_ids = np.empty(len(points), np.int32)
    chunk_size = max(1, _DISTANCES_PER_CHUNK // max(1, len(centres)))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        scores = (-2 * centres) @ chunk.T
        scores += squared_norms[:, None]
        tolerance = rel_tolerance * (
            np.einsum("ij,ij->i", chunk, chunk) + squared_norms.max()
        )
        num_candidates, nearest = count_and_index @ (
            scores <= scores.min(axis=0) + tolerance
        )
        ambiguous = np.flatnonzero(num_candidates != 1)
        if len(ambiguous):
            nearest[ambiguous] = _squared_distances(
                chunk[ambiguous, None], centres
            ).argmin(axis=1)
        cluster_ids[start : start + chunk_size] = nearest
    return cluster_ids, _squared_distances(points, centres[cluster_ids])


def tally(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> ClusterStats:
    """Assign weighted points to their nearest centres and compute per-cluster statistics."""
    cluster_ids, squared_distances = find_nearest_centres(points, centres)

    def sum_by_cluster(values: np.ndarray | int) -> np.ndarray:
        weighted = weights * values
        totals = np.zeros(len(centres), weighted.dtype)
        np.add.at(totals, cluster_ids, weighted)
        return totals

    def sum_reproducibly(values: np.ndarray) -> np.ndarray:
        """Sum coarse and fine parts separately; each has few enough bits to be exact in any order."""
        coarse = np.rint(values / _COARSE_STEP) * _COARSE_STEP
        fine = np.rint((values - coarse) / _FINE_STEP) * _FINE_STEP
        return np.stack([sum_by_cluster(coarse), sum_by_cluster(fine)])

    norms = np.sqrt(np.einsum("ij,ij->i", points, points, dtype=np.float64))
    return ClusterStats(
        sizes=sum_by_cluster(1),
        sums=np.stack([sum_by_cluster(coords) for coords in points.T], axis=1),
        squared_errors=sum_by_cluster(squared_distances),
        signal=sum_reproducibly(norms),
        noise=sum_reproducibly(np.sqrt(squared_distances)),
    )


def fit_models(
    models: Mapping[int, KMeansModel],
    stats_fn: ClusterStatsFn,
    criteria: StoppingCriteria,
    on_iteration: Callable[[KMeansModel], None] | None = None,
) -> dict[int, KMeansModel]:
    """Fit several models together, iterating each until it meets the stopping criteria.

    ``stats_fn`` computes cluster statistics for all active models in one pass over the points.
    """
    fitted, active = {}, dict(models)
    while active:
        stats = stats_fn(
            {model_id: model.centres for model_id, model in active.items()}
        )
        for model_id, model in list(active.items()):
            if criteria.is_met(model, stats[model_id]):
                fitted[model_id] = replace(active.pop(model_id), tally=stats[model_id])
            else:
                active[model_id] = model.moved(stats[model_id])
                if on_iteration:
                    on_iteration(active[model_id])
    return fitted


def make_local_stats_fn(points: np.ndarray, weights: np.ndarray) -> ClusterStatsFn:
    """Build a ``ClusterStatsFn`` for points that fit in memory."""

    def compute_stats(models: Mapping[int, np.ndarray]) -> dict[int, ClusterStats]:
        return {
            model_id: tally(points, weights, centres)
            for model_id, centres in models.items()
        }

    return compute_stats


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(np.square(a[..., axis] - b[..., axis]) for axis in range(a.shape[-1]))
