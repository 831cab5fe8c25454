"""Word shingle sets, MinHash signatures, and pairwise comparison within bounded tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from millrace.llm import arrays
from millrace.llm.hashing import GOLDEN_GAMMA, mix64, hash_words

SIGNATURE_SCHEMA = (
    "doc_id long, size long, digest long, check long, signature array<long>"
)
CANDIDATE_SCHEMA = "tile long, doc_id long, partners array<long>"

_SLICE_BYTES = 1 << 19
_TILE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair is verified against its shingle sets if enough signature ``coordinates`` collide. The
    required count is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss_rate``; the false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        if self.min_collisions < 1:
            raise ValueError("this threshold and miss rate need more coordinates")

    @property
    def min_collisions(self) -> int:
        """The largest collision count that can be required without exceeding ``miss_rate``."""
        n = self.coordinates
        p = self.threshold
        miss_probability = 0.0
        for k in range(n):
            miss_probability += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if miss_probability > self.miss_rate:
                return k
        return n

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
        word_hashes, word_counts = hash_words(texts)
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        padding = self.shingle_words - 1
        starts = arrays.lengths_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[arrays.expand_ranges(starts[:-1], word_counts)] = word_hashes
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            window_hashes = mix64(
                window_hashes + padded[shift : shift + len(window_hashes)]
            )

        sizes = np.maximum(word_counts - padding, word_counts > 0)
        shingles = window_hashes[arrays.expand_ranges(starts[:-1], sizes)]
        offsets = arrays.lengths_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = arrays.is_run_start(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute signatures (``SIGNATURE_SCHEMA``). Equal sets share ``digest`` and ``check``."""
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(1 << 64, size=self.coordinates, dtype=np.uint64) | 1
        for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = self.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]
            digests = np.zeros((2, len(sizes)), np.uint64)
            digests[:, sizes > 0] = np.add.reduceat(
                [shingles, mix64(shingles + GOLDEN_GAMMA)], starts, 1
            )
            min_hashes = [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in permutations
            ]
            values = np.transpose(min_hashes).ravel().view(np.int64)
            bounds = arrays.lengths_to_offsets(sizes > 0) * self.coordinates
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": digests[0].view(np.int64),
                    "check": digests[1].view(np.int64),
                    "signature": arrays.to_list_array(values, bounds),
                }
            )

    def count_collisions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find candidate pairs (``CANDIDATE_SCHEMA``) in postings sorted by tile and set size.

        Each posting is compared with later ones in its tile until their sets are too large to meet
        the threshold. Pairs with the same ``side`` or ``component`` are skipped, as are pairs
        already covered by a rarer posting list. Longer lists are never scanned, because the
        signatures show whether both documents are in them.
        """
        min_collisions = self.min_collisions
        for batch in arrays.rebatch_by_group(batches, "tile", _TILE_BATCH_BYTES):
            tile, size, side, component, doc_id = (
                batch[name].to_numpy()
                for name in ("tile", "size", "side", "component", "doc_id")
            )
            values, is_rarer = self._dense(batch)
            pair_chunks = []
            active = np.arange(len(batch))
            distance = 0
            while len(active):
                distance += 1
                a = active[active + distance < len(batch)]
                b = a + distance
                active = a[(tile[a] == tile[b]) & self._alike(size[a], size[b])]
                a, b = active, active + distance
                a = a[(side[a] != side[b]) & (component[a] != component[b])]
                collisions = values[a] == values[a + distance]
                a = a[
                    (collisions.sum(1) >= min_collisions)
                    & ~(collisions & is_rarer[a]).any(1)
                ]
                pair_chunks.append(np.stack([a + distance, a]))

            pairs = np.concatenate(pair_chunks, axis=1)
            source_rows, partner_rows = pairs[:, np.argsort(pairs[0], kind="stable")]
            candidate_rows = np.flatnonzero(np.bincount(pairs.ravel()))
            bounds = np.append(
                np.searchsorted(source_rows, candidate_rows), len(source_rows)
            )
            yield pa.record_batch(
                {
                    "tile": tile[candidate_rows],
                    "doc_id": doc_id[candidate_rows],
                    "partners": arrays.to_list_array(doc_id[partner_rows], bounds),
                }
            )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates by Jaccard similarity and yield edges that connect near-duplicates.

        The input must include ``text`` and be sorted by tile. Documents that are already connected
        are not compared, so a tile of near-duplicates takes one comparison per document and
        produces a tree.
        """
        for batch in arrays.rebatch_by_group(batches, "tile", _TILE_BATCH_BYTES):
            doc_ids, first_rows, doc_indices = np.unique(batch["doc_id"], True, True)
            shingles, offsets = self.shingle_sets(batch["text"].take(first_rows))
            sets = np.split(pd.factorize(shingles)[0], offsets[1:-1])
            partners = np.searchsorted(doc_ids, batch["partners"].flatten())
            bounds = arrays.lengths_to_offsets(batch["partners"].value_lengths())

            root = np.arange(len(doc_ids))
            in_set_a = np.zeros(len(shingles), bool)
            for row in np.flatnonzero(np.diff(bounds)):
                a = doc_indices[row]
                candidates = partners[bounds[row] : bounds[row + 1]]
                in_set_a[sets[a]] = True
                while len(candidates := candidates[root[candidates] != root[a]]):
                    b, candidates = candidates[0], candidates[1:]
                    overlap = np.count_nonzero(in_set_a[sets[b]])
                    if self._alike(overlap, len(sets[a]) + len(sets[b]) - overlap):
                        root[root == max(root[a], root[b])] = min(root[a], root[b])
                in_set_a[sets[a]] = False
            has_parent = doc_ids != doc_ids[root]
            yield pa.record_batch(
                {"node": doc_ids[has_parent], "parent": doc_ids[root[has_parent]]}
            )

    def _alike(
        self, overlap: np.ndarray | int, union_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return overlap / union_size >= self.threshold

    def _dense(self, postings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Build dense posting-by-coordinate matrices of posting list codes and rarity flags.

        A flag is set if that list is rarer than the posting's own. Values unique to one document
        are omitted from the input and are filled with a sentinel that never collides.
        """
        codes = postings["codes"].flatten().to_numpy()
        counts = postings["codes"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(postings)), counts)
        flat_indices = rows * self.coordinates + codes % self.coordinates
        values = np.repeat(~np.arange(len(postings), dtype=np.int32), self.coordinates)
        values[flat_indices] = codes
        is_rarer = np.zeros(len(values), bool)
        rarer_indices = arrays.expand_ranges(
            arrays.lengths_to_offsets(counts)[:-1], postings["rank"].to_numpy()
        )
        is_rarer[flat_indices[rarer_indices]] = True
        return values.reshape(-1, self.coordinates), is_rarer.reshape(
            -1, self.coordinates
        )
