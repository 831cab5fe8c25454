"""Score documents with a sharded Pitman-Yor model of any size, without broadcasting it.

Each block of documents looks up each distinct word and bigram in the model's shards only once, so
a frequent word costs no more than a rare one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.bigrams import BLOCK_SCHEMA, TokenBlock, iter_token_blocks
from millrace.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardInbox,
    deliver,
    filter_by_kind,
    build_messages,
    assign_shards,
)
from millrace.llm.pitman_yor import (
    BIGRAM_KEY_DTYPE,
    PitmanYorModel,
    bigram_keys_to_ints,
    to_bigram_keys,
)
from millrace.plans.workspace import Workspace, keep

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


def score_documents(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Compute the log probability and perplexity of each row's full text under ``model``.

    Returns ``doc_id``, ``n_tokens`` (including the end token, so 1 for a null or empty text),
    ``n_known`` (tokens seen in training), ``score`` (log10 probability, with each token's
    probability averaged over the model's samples), ``perplexity``, and the baseline
    ``unigram_score`` (log10 probability under a unigram model with add-one smoothing). Rows are
    scored independently, regardless of their ids. A model trained on no rows has a single outcome,
    the out-of-vocabulary word, and scores every text 0.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    totals = _ModelTotals(model)
    with Workspace(docs.sparkSession, "scoring") as workspace:
        blocks = workspace.save(texts.mapInArrow(_serialize_blocks, BLOCK_SCHEMA))
        replies = []
        for request_lookups, serve_lookups, kinds in (
            (_request_bigram_lookups, _serve_bigram_lookups, ("pair", "pair_weight")),
            (_request_word_lookups, _serve_word_lookups, ("word", "word_entry")),
        ):
            requests = blocks.mapInArrow(
                functools.partial(request_lookups, model.shards), MESSAGE_SCHEMA
            )
            handler, lookup_tables = functools.partial(
                serve_lookups, totals
            ), filter_by_kind(model.tables, *kinds)
            replies.append(
                workspace.save(deliver(handler, model.shards, requests, lookup_tables))
            )

        cogrouped = blocks.groupBy("shard").cogroup(
            DataFrame.union(*replies).groupBy("shard")
        )
        scores = cogrouped.applyInArrow(
            lambda block_row, messages: _score_block(totals, block_row, messages),
            _SCORE_SCHEMA,
        )
        scores = keep(scores, "document-scores")
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _ModelTotals:
    """The small set of model-wide parameters serialized with every task."""

    def __init__(self, model: PitmanYorModel) -> None:
        self.shards = model.shards
        self.context = model.sampler.context
        self.parents = model.parents
        self.unigram_total = model.tokens + model.words + 1
        self.unseen_word = np.zeros(1, model.sampler.word_entry)
        self.unseen_pair = np.zeros(1, "<f4")


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(
        iter_token_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        yield block.to_row(block_id)


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, TokenBlock]]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["shard"].to_pylist()):
            yield block_id, TokenBlock.from_row(batch, row_idx)


def _request_bigram_lookups(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _deserialize_blocks(batches):
        _, hashes = block.pairs()
        yield build_messages(
            "pair?", to_bigram_keys(hashes), assign_shards(hashes, shards), block_id
        )


def _request_word_lookups(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _deserialize_blocks(batches):
        yield build_messages(
            "word?", block.words, assign_shards(block.words, shards), block_id
        )


def _serve_bigram_lookups(
    totals: _ModelTotals, inbox: ShardInbox
) -> Iterator[pa.RecordBatch]:
    keys = bigram_keys_to_ints(inbox.read("pair", BIGRAM_KEY_DTYPE))
    weights = np.append(inbox.read("pair_weight", "<f4"), totals.unseen_pair)
    yield inbox.answer(
        "pair?",
        BIGRAM_KEY_DTYPE,
        lambda lookup_keys: weights[
            _find_key_indices(keys, bigram_keys_to_ints(lookup_keys))
        ],
    )


def _serve_word_lookups(
    totals: _ModelTotals, inbox: ShardInbox
) -> Iterator[pa.RecordBatch]:
    words = inbox.read("word", "<u8")
    entries = np.append(
        inbox.read("word_entry", totals.unseen_word.dtype), totals.unseen_word
    )
    yield inbox.answer(
        "word?",
        "<u8",
        lambda lookup_keys: entries.take(_find_key_indices(words, lookup_keys)),
    )


def _find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return each lookup key's index in ``sorted_keys``, or ``len(sorted_keys)`` if missing."""
    indices = np.searchsorted(sorted_keys, lookup_keys)
    return np.where(
        np.append(sorted_keys, np.uint64(0))[indices] == lookup_keys,
        indices,
        len(sorted_keys),
    )


def _score_block(
    totals: _ModelTotals, block_row: pa.Table, messages: pa.Table
) -> pa.Table:
    block = TokenBlock.from_row(block_row, 0)
    inbox = ShardInbox(messages)
    bigram_indices, hashes = block.pairs()
    weights = inbox.replies("pair?", "<f4", assign_shards(hashes, totals.shards))
    entries = inbox.replies(
        "word?", totals.unseen_word.dtype, assign_shards(block.words, totals.shards)
    )
    counts = entries["count"]
    contexts = block.contexts
    tokens = block.tokens

    # Every word is followed by a token, and each document starts with the end token as context.
    # So a word's count is also the customer count of its own Chinese restaurant process.
    probabilities = (
        weights[bigram_indices] / (totals.context.strength + counts)[contexts]
    )
    for parent, seating in zip(totals.parents, entries["seated"].T):
        backoff = totals.context.backoff(counts, counts - seating["guests_joined"])
        parent_customers = counts - seating["tokens_joined"]
        parent_probabilities = parent.probability(
            parent_customers - parent.prior.discount * seating["parent_tables"]
        )
        probabilities += (backoff / len(totals.parents))[
            contexts
        ] * parent_probabilities[tokens]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": sum_by_document(np.minimum(counts, 1)[tokens]),
            "unigram_score": sum_by_document(
                np.log10((counts + 1) / totals.unigram_total)[tokens]
            ),
            "score": sum_by_document(np.log10(probabilities)),
        }
    )
