"""Vectorised 64-bit hashing of the words or byte ranges in a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import flatten_bytes, lengths_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty ranges of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    byte_offsets = 8 * expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    values = uint64_view[np.repeat(starts, chunk_counts) + byte_offsets]
    bounds = lengths_to_offsets(chunk_counts)
    values[bounds[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
    values += (byte_offsets.view(np.uint64) + 1) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(values), bounds[:-1]) + lengths.astype(np.uint64)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_ranges(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )
