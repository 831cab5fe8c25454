"""Tokenise documents into blocks of hashed tokens and extract their bigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from millrace.llm.arrays import slice_batches
from millrace.llm.hashing import GOLDEN_GAMMA, mix64, hash_words

BLOCK_SCHEMA = (
    "shard long, doc_ids array<long>, lengths binary, words binary, tokens binary"
)

# End-of-document token. It is also the context of a document's first word.
END_TOKEN = np.uint64(0)

_SLICE_BYTES = 1 << 20
_BLOCK_TOKENS = 1 << 21


@dataclass(frozen=True)
class TokenBlock:
    """A dictionary-encoded block of consecutive documents.

    ``tokens`` indexes into ``words``, the block's distinct word hashes.
    """

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        """The token preceding each token. The first wraps around to the final end token."""
        return np.roll(self.tokens, 1)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bigram index and the distinct bigram hashes."""
        return pd.factorize(
            hash_bigrams(self.words[self.contexts], self.words[self.tokens])
        )

    def to_row(self, shard_id: int) -> pa.RecordBatch:
        """Serialise the block as a single row matching ``BLOCK_SCHEMA``."""
        # Token indices compress much better when their bytes are grouped by significance.
        byte_planes = (
            self.tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        return pa.record_batch(
            {
                "shard": [shard_id],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "lengths": [self.lengths.astype("<i8").tobytes()],
                "words": [self.words.astype("<u8").tobytes()],
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> TokenBlock:
        """Deserialise a block from a row produced by :meth:`to_row`."""
        lengths = np.frombuffer(batch["lengths"][row_index].as_buffer(), "<i8")
        byte_planes = pa.decompress(
            batch["tokens"][row_index].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        tokens = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )
        words = np.frombuffer(batch["words"][row_index].as_buffer(), "<u8")
        return cls(batch["doc_ids"][row_index].values, lengths, words, tokens)


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of word hashes into a bigram hash."""
    return mix64(contexts * GOLDEN_GAMMA + words)


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenise documents (``doc_id``, ``text``) and yield blocks of about two million tokens."""
    buffer, num_tokens = [], 0
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        hashes, counts = hash_words(batch["text"])
        # take() copies the ids, so the batch and its text buffers can be freed.
        doc_ids = batch["doc_id"].take(np.arange(len(batch)))
        buffer.append(
            (doc_ids, counts + 1, np.insert(hashes, np.cumsum(counts), END_TOKEN))
        )
        num_tokens += len(hashes) + len(counts)
        if num_tokens >= _BLOCK_TOKENS:
            block = _build_block(*zip(*buffer))
            buffer = []
            num_tokens = 0
            yield block
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(doc_ids: tuple, lengths: tuple, hashes: tuple) -> TokenBlock:
    tokens, words = pd.factorize(np.concatenate(hashes))
    return TokenBlock(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), words, tokens.astype("<u4")
    )
