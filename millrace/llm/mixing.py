"""Weighted source mixing using systematic sampling.

Each document's expected copy count is ``target / source size``. These counts are accumulated over
the source's documents from a single random offset, and a document is emitted once per integer in
its interval of the cumulative sum. Unlike independent sampling, this meets each target almost
exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.columns import document_key, wrap_rows_with_key, word_count
from millrace.operators.ordering import prefix_scan, partitioned_prefix_scan
from millrace.plans import limits
from millrace.plans.lineage import checkpoint_and_aggregate, stage_as_parquet
from millrace.plans.skew import join_lookup

# Weights keyed by source name, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

# Default mix: source weights cycle through 5, 2 and 1, with a budget of 1.5x the total word count.
DEFAULT_WEIGHTS = (5, 2, 1)
DEFAULT_BUDGET = 1.5


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A total of ``budget`` times the corpus word count is allocated to the sources by ``weights``.
    Each target is capped at ``max_copies`` times its source's word count, and the excess is
    redistributed by weight. Null counts as a source and sorts last. A source that is missing from
    a weight mapping, or has no words, gets no allocation. Documents are processed in size order,
    so each source deviates from its target by less than the size of its largest document.

    Returns ``doc_id``, ``source``, ``size`` (word count; 0 for a null text), ``source_size``,
    ``target`` and ``copies``. Duplicate rows count as separate documents. The result depends only
    on the rows and ``seed``, not on row order or partitioning.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed)
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`.

    Adds a ``copy`` column numbering each document's copies from 1, replacing it if it exists.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed).filter("copies > 0")
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    sampled = (
        wrap_rows_with_key(docs, document_key("source"))
        .join(copy_counts, "key")
        .dropDuplicates(["key"])
    )
    copies = sampled.select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or copy limit may be negative"
        )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    sizes = docs.select(
        document_key("source"), source_key, word_count("text").alias("size")
    )
    sizes = stage_as_parquet(sizes, "document-sizes")
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, n_sources = checkpoint_and_aggregate(
        _with_weights(sources, weights), "count(*)"
    )
    targets = sources.select(
        "origin", "source_size", _allocate_word_budget(sources, budget, max_copies)
    )

    indexed = partitioned_prefix_scan(
        sizes.withColumn("shuffled", xxhash64("key", lit(seed))),
        order=["size", "shuffled", "key"],
        by=["origin"],
        position="earlier",
        few_series=n_sources <= limits.MAX_LISTED_HOT_KEYS.of(docs),
    )
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    offset = shiftrightunsigned(xxhash64(lit(seed), "origin"), 44) / (1 << 20)

    # The expected count is constant within a source, so its prefix sum is a product, which avoids
    # the rounding error of a running sum. The integer part yields the same copies at any offset.
    def count_extra_copies(n_docs: Column) -> Column:
        return floor(offset + n_docs * (expected_copies % 1))

    copies = (
        floor(expected_copies)
        + count_extra_copies(col("earlier") + 1)
        - count_extra_copies(col("earlier"))
    )
    return join_lookup(indexed, targets, ["origin"]).withColumn("copies", copies)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    indexed = prefix_scan(sources, [source.asc_nulls_last()], position="number")
    weight_index = (col("number") % len(weights)).cast("int")
    return indexed.withColumn(
        "weight", get(lit([float(w) for w in weights]), weight_index)
    )


def _allocate_word_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    max_words = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        total_words, capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum("source_size")),
            zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(weight * words_per_weight, max_words.cast("double")).alias(
                "target"
            )
        words_per_weight = next_words_per_weight
