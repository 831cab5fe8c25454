"""Hash-based sparse suffix sorting and detection of long repeated substrings.

Polynomial prefix hashes compare any two ranges in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes. Each merge sort comparison therefore takes logarithmic
time, however similar the suffixes are. The result is verified against the raw bytes, and the sort
is retried with another base if a hash collision corrupted it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from millrace.errors import VerificationError
from millrace.llm.arrays import lengths_to_offsets, expand_ranges, is_run_start

_PRIME = (1 << 31) - 1
_MAX_ATTEMPTS = 20


class _Suffixes:
    """Suffixes of ``data``, truncated at ``ends`` and identified by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ) -> None:
        self.data = data
        self.starts = starts
        self.lengths = ends - starts
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            next_powers = powers[: len(data) + 1 - len(powers)] * pow(
                base, len(powers), _PRIME
            )
            powers = np.concatenate([powers, next_powers % _PRIME])
        self._prefixes = lengths_to_offsets(data * powers[:-1] % _PRIME)
        self._scales = powers[starts]

    def common_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length by comparing hashes. Collisions can only overestimate it."""
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        start_a, start_b = self.starts[a], self.starts[b]
        prefix_a = self._prefixes[start_a]
        prefix_b = self._prefixes[start_b]
        scale_a = self._scales[a]
        scale_b = self._scales[b]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = (self._prefixes[start_a + candidate] - prefix_a) % _PRIME * scale_b
            hash_b = (self._prefixes[start_b + candidate] - prefix_b) % _PRIME * scale_a
            lcp = np.where((hash_a - hash_b) % _PRIME == 0, candidate, lcp)
        return lcp

    def precede(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b`` given their LCP length, breaking ties by index."""
        next_a = self._byte(a, lcp)
        next_b = self._byte(b, lcp)
        return (next_a < next_b) | ((next_a == next_b) & (a < b))

    def agree(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Return whether the first ``lcp`` raw bytes match for every pair."""
        bytes_a, bytes_b = (
            self.data[expand_ranges(self.starts[side], lcp)] for side in (a, b)
        )
        return np.array_equal(bytes_a, bytes_b)

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        value = self.data.take(self.starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.lengths[suffix], value, -1)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ranges of ``data`` within each run of equal ``groups``.

    Returns the sorted indices and the LCP array: the number of leading bytes each range shares
    with its predecessor, or -1 for the first range in a group.
    """
    non_first = np.flatnonzero(~is_run_start(groups))
    for base in bases or _random_bases():
        suffixes = _Suffixes(data, starts, ends, base)
        order = _mergesort(suffixes, groups)
        adjacent_pairs = order[non_first - 1], order[non_first]
        pair_lcp = suffixes.common_lengths(*adjacent_pairs)
        if (
            np.bincount(order, minlength=len(order)).all()
            and suffixes.agree(*adjacent_pairs, pair_lcp)
            and suffixes.precede(*adjacent_pairs, pair_lcp).all()
        ):
            lcp = np.full(len(order), -1)
            lcp[non_first] = pair_lcp
            return order, lcp
    raise VerificationError("hash collisions misled every attempt to sort the suffixes")


def find_repeat_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_length`` extend before and after each anchor.

    A match is the substring two segments of a group share when aligned at their anchors. Both the
    suffixes at the anchors and the reversed prefixes before them are sorted. Among segments that
    share some bytes after the anchor, the longest match before it is with a neighbour in
    reversed-prefix order. The search starts with whole groups and splits them where they branch.
    """
    members, lcp = sort_suffixes(data, anchors, offsets[1:], groups)
    size, reversed_data = len(data), data[::-1].copy()
    backward_order, backward_lcp = sort_suffixes(
        reversed_data, size - anchors, size - offsets[:-1], groups
    )
    backward_rank = np.argsort(backward_order)
    backward_lcp = np.append(backward_lcp, -1)

    left_extents, right_extents = np.zeros((2, len(anchors)), np.int64)
    while (has_neighbour := (lcp >= 0) | np.append(lcp[1:] >= 0, False)).any():
        members = members[has_neighbour]
        lcp = lcp[has_neighbour]
        is_start = lcp < 0
        branch = np.cumsum(is_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_start, size, lcp), np.flatnonzero(is_start)
        )[branch]
        sorted_members = members[np.lexsort((backward_rank[members], branch))]
        left_lcp = np.minimum.reduceat(backward_lcp, backward_rank[sorted_members] + 1)[
            :-1
        ]
        pairs = np.flatnonzero(~is_start[1:] & (left_lcp + depth[1:] >= min_length))
        for segments in (sorted_members[pairs], sorted_members[pairs + 1]):
            left_extents[segments] = np.maximum(left_extents[segments], left_lcp[pairs])
            right_extents[segments] = depth[pairs]
        lcp[lcp == depth] = -1
    return left_extents, right_extents


def _random_bases() -> Iterator[int]:
    return map(int, np.random.default_rng(0).integers(256, _PRIME, _MAX_ATTEMPTS))


def _mergesort(suffixes: _Suffixes, groups: np.ndarray) -> np.ndarray:
    """Merge sort each group bottom-up, using a vectorized binary search into the sibling run."""
    order = np.arange(len(groups))
    group_starts = np.flatnonzero(is_run_start(groups))
    group_sizes = np.diff(group_starts, append=len(groups))
    start = np.repeat(group_starts, group_sizes)
    size = np.repeat(group_sizes, group_sizes)
    offset = order - start
    width = 1
    while width < group_sizes.max(initial=0):
        sibling_offset = (offset // width ^ 1) * width
        positions = np.flatnonzero(sibling_offset < size)
        low = (start + sibling_offset)[positions]
        high = (start + np.minimum(sibling_offset + width, size))[positions]
        dest_base = (start + offset // (2 * width) * 2 * width + offset % width)[
            positions
        ] - low
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            pair = order[middle], order[positions[active]]
            precedes = suffixes.precede(*pair, suffixes.common_lengths(*pair))
            low[active[precedes]] = middle[precedes] + 1
            high[active[~precedes]] = middle[~precedes]
        order[dest_base + low] = order[positions]
        width *= 2
    return order
