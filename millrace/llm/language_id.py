"""Document language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, the network classifies every byte in each window, and
the per-byte probabilities are averaged to score the document. Training uses a bounded sample;
inference is a single pass over the full texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from millrace.llm import gru
from millrace.llm.arrays import (
    flatten_bytes,
    slice_batches,
    expand_ranges,
    is_run_start,
)
from millrace.llm.learning import optimize_with_adam
from millrace.plans.lineage import evaluate_once

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 96
_EXCERPT_CHARACTERS = 512
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language for each label index."""

    languages: tuple[str, ...]
    network: gru.GRUWeights


def train_language_model(
    labelled: DataFrame,
    docs_per_language: int = 1_000,
    max_docs: int = 100_000,
    units: int = 8,
    steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train on a sample of ``text`` and ``lang``, skipping rows with no label or no letters.

    Sampling is hash-based, so it does not depend on row order. It takes one excerpt of at most 512
    characters from each of at most ``docs_per_language`` documents per language, up to ``max_docs``
    in total. More languages require more hidden ``units`` per direction and more ``steps``. With no
    training examples, the model has no languages and labels every text as undetermined.
    """
    sample = _sample(labelled, docs_per_language, max_docs, seed).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_weights(units, len(languages), rng)
    if len(languages) < 2:
        return LanguageModel(tuple(languages), network)

    data, offsets = flatten_bytes(sample["excerpt"].combine_chunks())
    sample_probs = (
        np.diff(offsets)
        / np.bincount(labels, np.diff(offsets))[labels]
        / len(languages)
    )

    def compute_batch_gradients() -> gru.GRUWeights:
        batch_indices = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sample_probs)
        # Windows near the end of an excerpt are truncated, like a text's last window at inference.
        ends = offsets[batch_indices + 1]
        windows = _extract_windows(
            data, rng.integers(offsets[batch_indices], ends), ends
        )
        return gru.compute_gradients(network, windows, labels[batch_indices])

    optimize_with_adam(network, compute_batch_gradients, steps, rate=0.06)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most probable ``lang_pred`` and its probability ``score``.

    Predictions use only the text, and ties are broken by language name. A text that is null or has
    no letters is labelled ``und`` with score 0.
    """
    return _predict_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "guess.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where :func:`identify_languages` finds a language with at least ``min_score``."""
    is_known = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return _predict_languages(docs, model).filter(is_known).select("row.*")


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return single-language byte spans: ``doc_id``, ``start``, ``end`` (exclusive) and ``lang``.

    Span boundaries show where a document changes language. No spans are returned for null or empty
    texts, or if the model has no languages.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            predictions = _predict_window_batches(model.network, data, offsets)
            labels = np.concatenate([p.argmax(0).T[p.any(0).T] for _, p in predictions])
            starts = np.union1d(np.flatnonzero(is_run_start(labels)), offsets[:-1])
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts - offsets[rows],
                    "end": np.append(starts[1:], len(data)) - offsets[rows],
                    "lang": pa.array(model.languages).take(labels[starts]),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    texts = texts.filter((col("text") != "") & lit(bool(model.languages)))
    return texts.mapInArrow(
        extract_spans, "doc_id long, start long, end long, lang string"
    )


def _sample(
    labelled: DataFrame, docs_per_language: int, max_docs: int, seed: int
) -> DataFrame:
    valid = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed = valid.select("lang", "text", xxhash64("text", lit(seed)).alias("draw"))
    n_starts = greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    excerpt = substr(
        "text", pmod("draw", n_starts).cast("int") + 1, lit(_EXCERPT_CHARACTERS)
    )
    # Keep the lowest-hash row in each of a fixed number of buckets per language. This avoids skew:
    # a common language is partially aggregated map-side, then spread across many tasks.
    buckets = hashed.groupBy(
        pmod(xxhash64("draw"), docs_per_language).alias("slot"), "lang"
    )
    sampled = buckets.agg(
        F.min(struct("draw", excerpt.alias("text")))["text"].alias("excerpt")
    )
    return sampled.orderBy("slot", "lang").limit(max_docs)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``row`` struct, with its prediction in ``guess``."""

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        totals = np.zeros((len(texts), len(model.languages)))
        for rows, probabilities in _predict_window_batches(
            model.network, data, offsets
        ):
            np.add.at(totals, rows, probabilities.sum(1).T)
        languages = pa.array(model.languages).take(totals.argmax(1))
        scores = totals.max(1) / np.maximum(totals.sum(1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang_pred", "score"]
        )

    text = col("row.text")
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        prediction = when(text.rlike(_LETTER_PATTERN), predict(text)).otherwise(
            prediction
        )
    return evaluate_once(docs.select(struct("*").alias("row")), guess=prediction)


def _predict_window_batches(
    network: gru.GRUWeights, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text indices and predicted probabilities for each batch of windows."""
    counts = -(-np.diff(offsets) // _WINDOW_BYTES)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[rows] + _WINDOW_BYTES * expand_ranges(
        np.zeros_like(counts), counts
    )
    for batch_start in range(0, len(rows), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch_slice], offsets[rows[batch_slice] + 1]
        )
        yield rows[batch_slice], gru.predict_probabilities(network, windows)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    indices = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), gru.PADDING)
