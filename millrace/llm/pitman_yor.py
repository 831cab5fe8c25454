"""Fit a hierarchical Pitman-Yor bigram model to a corpus with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the
tokens that follow it. Each of its tables is a customer of one shared parent (unigram) restaurant,
whose own tables draw from a uniform base distribution.

Bigrams are sharded by bigram hash, so even the most frequent context is spread over all shards.
Words are sharded by word hash. Each sweep is a round trip: the bigram shards sample their table
counts and send per-word sums; the word shards sample the parent's table counts and each context's
auxiliary variable (``appetite``), and reply. As usual in a distributed sampler, the parent is held
fixed while its children are sampled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from millrace.llm.bigrams import iter_token_blocks, hash_bigrams
from millrace.llm.hashing import mix64
from millrace.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardInbox,
    ShardHandler,
    deliver,
    filter_by_kind,
    build_messages,
    assign_shards,
)
from millrace.llm.seating import PitmanYorPrior
from millrace.plans.workspace import Workspace, keep

# Within a shard, a bigram is identified by six bytes of its hash.
BIGRAM_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])

_PARTIAL_COUNT_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<u4")])
_BIGRAM_COUNT_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("count", "<i8")])
# Per word: token count, tables in its own restaurant, and tables serving it across all contexts.
_WORD_STATS_DTYPE = np.dtype(
    [("word", "<u8"), ("count", "<i8"), ("inside", "<i8"), ("serving", "<i8")]
)
_SAMPLED_WEIGHTS_DTYPE = np.dtype([("appetite", "<f4"), ("parent_weight", "<f4")])
# Per word and sample: how many of its restaurant's customers and how many of its own tokens joined
# an existing table, and its table count in the parent. These small numbers compress well.
_SEATING_COUNTS_DTYPE = np.dtype(
    [("guests_joined", "<i8"), ("tokens_joined", "<i8"), ("parent_tables", "<i8")]
)
_MESSAGE_WITH_SUMS_SCHEMA = f"{MESSAGE_SCHEMA}, customers long, tables long"

_MIN_SHARDS = 8


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: priors, burn-in sweeps, sweeps to average and random seed."""

    context: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=20.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=20.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError("at least one sweep of burn-in and one sample are needed")

    @property
    def word_entry(self) -> np.dtype:
        """The record dtype for a word's token count and its seating counts in each sample."""
        return np.dtype(
            [("count", "<i8"), ("seated", _SEATING_COUNTS_DTYPE, (self.samples,))]
        )


@dataclass(frozen=True)
class ParentTotals:
    """The totals of the parent restaurant after one sweep."""

    prior: PitmanYorPrior
    words: int
    customers: int
    tables: int

    def probability(self, weight: np.ndarray | float) -> np.ndarray | float:
        """Return a word's probability from its discounted count. Unseen words share one entry."""
        base_prob = self.prior.backoff(self.customers, self.tables) / (self.words + 1)
        return weight / (self.prior.strength + self.customers) + base_prob


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model, with ``tables`` persisted in the shared directory as per-shard messages.

    ``pair`` keys align with ``pair_weight``, the discounted count averaged over the samples, and
    ``word`` hashes align with ``word_entry``. Both kinds of key are sorted.
    """

    sampler: SamplerConfig
    tables: DataFrame
    shards: int
    tokens: int
    words: int
    parents: tuple[ParentTotals, ...]


def fit_pitman_yor(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    bytes_per_shard: int = 12 << 20,
) -> PitmanYorModel:
    """Fit the model on every token of every row, including duplicate rows.

    Text is split on ASCII whitespace with A-Z lowercased, and each row gets one end token; a null
    or empty text has only the end token. Words are identified by 64-bit hashes. There is one shard
    for every ``bytes_per_shard`` of text, which bounds task memory. The model depends only on the
    texts and the options, not on row order or partitioning.
    """
    texts = docs.select(lit(None).cast("long").alias("doc_id"), "text")
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shards = max(_MIN_SHARDS, math.ceil(total_bytes / bytes_per_shard))

    with Workspace(docs.sparkSession, "pitman-yor") as workspace:
        partial_counts = texts.mapInArrow(
            functools.partial(_count_bigrams, shards), MESSAGE_SCHEMA
        )
        bigram_counts = workspace.save(
            deliver(
                functools.partial(_merge_bigram_counts, shards), shards, partial_counts
            ),
            "kind",
        )
        vocabulary, sums = _save_with_sums(
            workspace,
            _merge_word_counts,
            shards,
            filter_by_kind(bigram_counts, "tally"),
        )
        num_tokens = sums["customers"]
        vocab_size = sums["tables"]

        parents, replies, samples = (
            [ParentTotals(sampler.parent, vocab_size, vocab_size, vocab_size)],
            [],
            [],
        )
        for sweep_index in range(sampler.burn_in + sampler.samples):
            sweep = _GibbsSweep(sampler, shards, sweep_index, parents[-1])
            table_counts = deliver(
                sweep.seat_children,
                shards,
                filter_by_kind(bigram_counts, "dish"),
                *replies,
            )
            state, sums = _save_with_sums(
                workspace, sweep.seat_parent, shards, vocabulary, table_counts
            )
            parents.append(ParentTotals(sampler.parent, vocab_size, **sums))
            replies = [filter_by_kind(state, "extra")]
            if sweep_index >= sampler.burn_in:
                samples.append(filter_by_kind(state, "dish_tables", "seated"))

        parents = tuple(parents[-sampler.samples :])
        average_samples = functools.partial(_average_samples, sampler)
        model_tables = deliver(
            average_samples,
            shards,
            filter_by_kind(bigram_counts, "single", "dish"),
            vocabulary,
            *samples,
        )
        return PitmanYorModel(
            sampler,
            keep(model_tables, "pitman-yor"),
            shards,
            num_tokens,
            vocab_size,
            parents,
        )


def to_bigram_keys(hashes: np.ndarray) -> np.ndarray:
    """Truncate bigram hashes to ``BIGRAM_KEY_DTYPE``, avoiding the bits that select the shard."""
    mixed = mix64(hashes)
    return _to_structured_array(
        BIGRAM_KEY_DTYPE, mixed.astype("<u4"), (mixed >> 32).astype("<u2")
    )


def bigram_keys_to_ints(keys: np.ndarray) -> np.ndarray:
    """Convert ``BIGRAM_KEY_DTYPE`` records to the integers that the model sorts them by."""
    return keys["high"].astype(np.uint64) << 32 | keys["low"]


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Each shard seeds its own generator, so task retries are deterministic."""

    sampler: SamplerConfig
    shards: int
    number: int
    parent: ParentTotals

    def seat_children(self, inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
        """Sample table counts for repeated bigrams; a singleton always has one table."""
        prior = self.sampler.context
        bigrams = inbox.read("dish", _BIGRAM_COUNT_DTYPE)
        words, context_indices, word_indices = _index_bigram_words(bigrams)
        word_shards = assign_shards(words, self.shards)
        if self.number == 0:
            tables = np.rint(bigrams["count"] ** prior.discount).astype(np.int64)
        else:
            sampled_weights = inbox.replies(
                "extra", _SAMPLED_WEIGHTS_DTYPE, word_shards
            )
            parent_probs = self.parent.probability(
                sampled_weights["parent_weight"].astype(float)
            )
            new_table_weights = (
                sampled_weights["appetite"][context_indices]
                * parent_probs[word_indices]
            )
            tables = prior.draw_tables(
                bigrams["count"], new_table_weights, self._random(1, inbox.shard)
            )
        extra_tables = (
            np.bincount(indices, tables - 1, len(words))
            for indices in (context_indices, word_indices)
        )
        yield build_messages(
            "extra",
            _to_structured_array(_WORD_STATS_DTYPE, words, 0, *extra_tables),
            word_shards,
            inbox.shard,
        )
        yield inbox.keep("dish_tables", tables)

    def seat_parent(self, inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
        """Sample parent table counts and context auxiliary variables for this shard's words."""
        prior = self.sampler.parent
        rng = self._random(2, inbox.shard)
        vocabulary = inbox.read("vocabulary", _WORD_STATS_DTYPE)
        extra_tables = inbox.read("extra", _WORD_STATS_DTYPE)
        word_indices = np.searchsorted(vocabulary["word"].copy(), extra_tables["word"])
        context_tables, parent_customers = (
            vocabulary[name]
            + np.bincount(word_indices, extra_tables[name], len(vocabulary)).astype(
                np.int64
            )
            for name in ("inside", "serving")
        )
        new_table_weight = prior.draw_appetite(
            self.parent.tables, self._random(0, 0)
        ) / (self.parent.words + 1)
        parent_tables = prior.draw_tables(
            parent_customers, np.full(len(vocabulary), new_table_weight), rng
        )
        parent_weights = parent_customers - prior.discount * parent_tables
        sampled_weights = _to_structured_array(
            _SAMPLED_WEIGHTS_DTYPE,
            self.sampler.context.draw_appetite(context_tables, rng),
            parent_weights,
        )
        seating_counts = _to_structured_array(
            _SEATING_COUNTS_DTYPE,
            vocabulary["count"] - context_tables,
            vocabulary["count"] - parent_customers,
            parent_tables,
        )

        yield _with_sums(
            inbox.answer(
                "extra", _WORD_STATS_DTYPE, lambda _: sampled_weights[word_indices]
            )
        )
        yield _with_sums(
            self._sample("dish_tables", inbox.read("dish_tables", "<i8"), inbox)
        )
        yield _with_sums(
            self._sample("seated", seating_counts, inbox),
            parent_customers.sum(),
            parent_tables.sum(),
        )

    def _sample(
        self, kind: str, records: np.ndarray, inbox: ShardInbox
    ) -> pa.RecordBatch:
        return build_messages(kind, records, inbox.shard, sender=self.number)

    def _random(self, stream_id: int, shard: int) -> np.random.Generator:
        return np.random.default_rng([self.sampler.seed, self.number, stream_id, shard])


def _count_bigrams(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_token_blocks(batches):
        bigram_ids, hashes = block.pairs()
        positions = _representative_indices(bigram_ids, len(hashes))
        word_hashes = (
            block.words[block.contexts[positions]],
            block.words[block.tokens[positions]],
        )
        partial_counts = _to_structured_array(
            _PARTIAL_COUNT_DTYPE, *word_hashes, np.bincount(bigram_ids)
        )
        yield build_messages(
            "pair", partial_counts, assign_shards(hashes, shards), sender=0
        )


def _merge_bigram_counts(shards: int, inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
    """Sum a shard's bigram counts and emit per-word statistics, assuming one table per bigram."""
    partial_counts = inbox.read("pair", _PARTIAL_COUNT_DTYPE)
    bigram_ids, hashes = pd.factorize(
        hash_bigrams(partial_counts["context"], partial_counts["word"]), sort=True
    )
    counts = np.bincount(bigram_ids, partial_counts["count"])
    partial_counts = partial_counts.take(
        _representative_indices(bigram_ids, len(hashes))
    )
    bigrams = _to_structured_array(
        _BIGRAM_COUNT_DTYPE, partial_counts["context"], partial_counts["word"], counts
    )
    yield inbox.keep("single", to_bigram_keys(hashes[counts == 1]))
    repeated = bigrams[counts > 1]
    yield inbox.keep(
        "dish", repeated.take(np.argsort(repeated["context"], kind="stable"))
    )

    words, context_indices, word_indices = _index_bigram_words(bigrams)
    tables = (
        np.bincount(indices, minlength=len(words))
        for indices in (context_indices, word_indices)
    )
    word_stats = _to_structured_array(
        _WORD_STATS_DTYPE, words, np.bincount(word_indices, counts, len(words)), *tables
    )
    yield build_messages("tally", word_stats, assign_shards(words, shards), inbox.shard)


def _merge_word_counts(inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
    word_stats = inbox.read("tally", _WORD_STATS_DTYPE)
    word_indices, words = pd.factorize(word_stats["word"].copy(), sort=True)
    vocabulary = _to_structured_array(
        _WORD_STATS_DTYPE,
        words,
        *(
            np.bincount(word_indices, word_stats[name])
            for name in _WORD_STATS_DTYPE.names[1:]
        ),
    )
    yield _with_sums(
        inbox.keep("vocabulary", vocabulary), vocabulary["count"].sum(), len(vocabulary)
    )


def _average_samples(
    sampler: SamplerConfig, inbox: ShardInbox
) -> Iterator[pa.RecordBatch]:
    """Combine a shard's samples into its partition of the model."""
    discount = sampler.context.discount
    singletons = inbox.read("single", BIGRAM_KEY_DTYPE)
    bigrams = inbox.read("dish", _BIGRAM_COUNT_DTYPE)
    mean_tables = (
        inbox.read("dish_tables", "<i8").reshape(sampler.samples, len(bigrams)).mean(0)
    )
    keys = np.concatenate(
        [singletons, to_bigram_keys(hash_bigrams(bigrams["context"], bigrams["word"]))]
    )
    weights = np.append(
        np.full(len(singletons), 1 - discount),
        bigrams["count"] - discount * mean_tables,
    )
    order = np.argsort(bigram_keys_to_ints(keys), kind="stable")
    yield inbox.keep("pair", keys.take(order))
    yield inbox.keep("pair_weight", weights[order].astype("<f4"))

    vocabulary = inbox.read("vocabulary", _WORD_STATS_DTYPE)
    seating_counts = inbox.read("seated", _SEATING_COUNTS_DTYPE).reshape(
        sampler.samples, len(vocabulary)
    )
    yield inbox.keep("word", vocabulary["word"].copy())
    yield inbox.keep(
        "word_entry",
        _to_structured_array(sampler.word_entry, vocabulary["count"], seating_counts.T),
    )


def _save_with_sums(
    workspace: Workspace, handler: ShardHandler, shards: int, *message_dfs: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    messages = deliver(handler, shards, *message_dfs, schema=_MESSAGE_WITH_SUMS_SCHEMA)
    return workspace.save_and_measure(
        messages, customers="sum(customers)", tables="sum(tables)"
    )


def _with_sums(
    messages: pa.RecordBatch, customers: int = 0, tables: int = 0
) -> pa.RecordBatch:
    """Append a shard's customer and table subtotals, which Spark sums while saving the messages."""
    for name, value in (("customers", customers), ("tables", tables)):
        messages = messages.append_column(
            name, pa.array(np.full(len(messages), value, np.int64))
        )
    return messages


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def _representative_indices(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the index of one occurrence of each group ID."""
    positions = np.empty(num_groups, np.intp)
    positions[group_ids] = np.arange(len(group_ids))
    return positions


def _index_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, and each bigram's context and word indices into them."""
    indices, words = pd.factorize(np.concatenate([bigrams["context"], bigrams["word"]]))
    return words, indices[: len(bigrams)], indices[len(bigrams) :]
