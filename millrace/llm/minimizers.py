"""Minimizer sampling to reduce the number of text suffixes that need sorting.

The *anchor* (minimizer) of each fixed-length window is its n-gram with the smallest hash. This
depends only on the window's bytes, so identical windows select the same n-gram at the same offset.
Adjacent windows usually share an anchor, and the windows that share one form a *segment*.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.hashing import GOLDEN_GAMMA, hash_ranges, mix64


class Segments(NamedTuple):
    """The text index, byte range, anchor position and anchor n-gram hash of each segment.

    Consecutive duplicate segments, as in a run of dashes, are collapsed into the first, and
    ``run_end`` is the end of the last duplicate. Otherwise ``run_end`` equals ``end``.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray
    run_end: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Assign each window to one segment, for the texts in ``data`` delimited by ``offsets``."""
    n_windows = max(0, len(data) - window_size + 1)
    ranks = (
        _sliding_reduce(data.astype(np.uint32), ngram_size, _combine_hashes).astype(
            np.uint64
        )
        << 32
    )
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    min_ranks = _sliding_reduce(
        ranks, window_size - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
    )

    text_bounds = np.concatenate([offsets, offsets - window_size + 1]).clip(
        0, n_windows
    )
    segment_bounds = np.union1d(
        np.flatnonzero(min_ranks[1:] != min_ranks[:-1]) + 1, text_bounds
    )
    start = segment_bounds[:-1]
    end = segment_bounds[1:] - 1 + window_size
    row = np.searchsorted(offsets, start, "right") - 1
    in_bounds = end <= offsets[row + 1]
    row = row[in_bounds]
    start = start[in_bounds]
    end = end[in_bounds]
    anchor = (min_ranks[start] & 0xFFFFFFFF).astype(np.int64)
    hashes = hash_ranges(data, anchor, np.full(len(anchor), ngram_size)).view(np.int64)

    first = np.flatnonzero(~_repeats_previous(data, row, start, end, hashes))
    run_end = np.maximum.reduceat(end, first)
    return Segments(
        row[first], start[first], end[first], anchor[first], hashes[first], run_end
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    factors = (
        mix64(np.array([level, -level]).view(np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    combined = first * factors[0]
    combined += second
    combined *= factors[1]
    return combined


def _repeats_previous(
    data: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Flag segments that are byte-identical to the previous segment in the same text."""
    is_repeat = np.zeros(len(row), bool)
    is_repeat[1:] = (
        (np.diff(hashes) == 0) & (np.diff(end - start) == 0) & (np.diff(row) == 0)
    )
    runs = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, stop in runs:
        period = start[first] - start[first - 1]
        low = start[first]
        high = end[stop - 1]
        mismatches = lengths_to_offsets(
            data[low:high] != data[low - period : high - period]
        )
        is_repeat[first:stop] = (
            mismatches[end[first:stop] - low] == mismatches[start[first:stop] - low]
        )
    return is_repeat
