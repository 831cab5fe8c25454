"""Removing long passages that occur more than once in a corpus, with a sparse suffix array.

Only suffixes at anchors are sorted (see ``minimizers``), and only those whose first gram stands at
another anchor too, since no other can be part of a repeat. They are shuffled by that gram, with the
bytes around them, and each bucket is sorted in a task (see ``suffix_sort``).

A gram that is too common for one task is dealt over many, which only drop their exact copies. What
is left is anchored again on longer grams, until at last a gram is the whole window and its bucket
holds nothing but copies. So the result is exact at any degree of skew.

The same search finds repeated sequences of words, once each word is a code of fixed width.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from millrace.llm import arrays
from millrace.llm.columns import document_key
from millrace.llm.hashing import hash_words
from millrace.llm.minimizers import find_segments
from millrace.llm.salting import JoinSalter
from millrace.llm.suffix_sort import find_repeat_extents
from millrace.plans.workspace import Workspace, keep

_KEY_FIELD = "key struct<doc_id: long, content: long>"
_SEGMENT_SCHEMA = f"{_KEY_FIELD}, origin long, start long, length long, anchor long, gram long, run long"
_BUCKETED_SCHEMA = (
    f"{_KEY_FIELD}, origin long, bytes binary, anchor long, bucket long, split boolean"
)
_MATCH_SCHEMA = f"{_KEY_FIELD}, start long, end long, bytes binary"
_ENCODED_SCHEMA = f"{_KEY_FIELD}, bytes binary"
_DEDUPLICATED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_CHUNK_BYTES = 1 << 18
_SLICE_BYTES = 1 << 17
_SORT_BYTES = 2 << 20
_WORD_BYTES = 6


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket: int = 4_096,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross document
    boundaries, but may overlap within a document. All occurrences are removed, so duplicate rows
    all become empty if they are long enough. Each sorted bucket has at most about ``max_bucket``
    suffixes.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and
    exclusive ``end``) and ``kept`` for each row. ``kept`` is binary, since a span boundary may fall
    inside a multi-byte character.

    A long passage is not removed if its words are short or its copies differ in spacing or case.
    With ``report_words``, a second search adds ``n_repeated_words``: the number of input words
    covered by a repeated sequence of that many words. This search removes nothing. Words are split
    on ASCII whitespace and compared by 48-bit hashes, with A-Z lowercased.
    """
    if min_bytes < 1 or max_bucket < 2:
        raise ValueError("a repeat needs at least one byte, and a bucket two suffixes")
    if report_words is not None and report_words < 1:
        raise ValueError("a reported passage needs at least one word")
    texts = docs.select(document_key(), col("text").cast("binary").alias("bytes"))
    with Workspace(docs.sparkSession, "repeats") as workspace:
        range_dfs = _find_repeated_ranges(
            workspace, _chunk_texts(texts, min_bytes), min_bytes, max_bucket
        )
        ranges_by_doc = functools.reduce(DataFrame.union, range_dfs).groupBy("key")
        ranges_by_doc = ranges_by_doc.agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
        ranges_by_doc = keep(ranges_by_doc, "repeated-ranges")
    annotated = texts.join(ranges_by_doc, "key", "left")
    if report_words is None:
        return annotated.mapInArrow(_remove_ranges, _DEDUPLICATED_SCHEMA)
    word_counts = _count_repeated_words(texts, report_words, max_bucket)
    annotated = annotated.join(word_counts, "key", "left").fillna(0, "n_repeated_words")
    return annotated.mapInArrow(
        _remove_ranges, f"{_DEDUPLICATED_SCHEMA}, n_repeated_words long"
    )


def _count_repeated_words(
    texts: DataFrame, min_words: int, max_bucket: int
) -> DataFrame:
    """Return ``key`` and ``n_repeated_words`` for texts with a repeat of at least ``min_words``."""
    window = min_words * _WORD_BYTES
    strings = texts.select("key", col("bytes").cast("string").alias("text"))
    with Workspace(texts.sparkSession, "repeats") as workspace:
        encoded = workspace.save(strings.mapInArrow(_encode_words, _ENCODED_SCHEMA))
        range_dfs = _find_repeated_ranges(
            workspace, _chunk_texts(encoded, window), window, max_bucket
        )
        # Codes of different words may share a prefix or suffix, so count only whole codes.
        word_ranges = functools.reduce(DataFrame.union, range_dfs).select(
            "key",
            ceil(col("start") / _WORD_BYTES).alias("start"),
            floor(col("end") / _WORD_BYTES).alias("end"),
        )
        window_spec = Window.partitionBy("key").orderBy("start")
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        added_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
        grouped = word_ranges.withColumn("added", added_words).groupBy("key")
        return keep(
            grouped.agg(F.sum("added").alias("n_repeated_words")), "repeated-words"
        )


def _chunk_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one."""
    last_start = length("bytes") - window
    origins = when(last_start >= 0, sequence(lit(0), last_start, lit(_CHUNK_BYTES)))
    chunk = substr("bytes", col("origin") + 1, lit(_CHUNK_BYTES + window - 1))
    exploded = texts.withColumn("origin", explode(origins))
    return exploded.select("key", col("origin").cast("long"), chunk.alias("bytes"))


def _find_repeated_ranges(
    workspace: Workspace, chunks: DataFrame, window: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``key``, ``start`` and ``end`` that together cover all repeated windows."""
    gram, remaining = max(1, window // 4), True
    while remaining:
        segments = chunks.mapInArrow(
            functools.partial(_segment_chunks, window, gram), _SEGMENT_SCHEMA
        )
        segments = workspace.save(segments)
        yield segments.filter("run > length").selectExpr(
            "key", "start", "start + run AS end"
        )

        candidates = chunks.join(
            _find_shared_segments(workspace, segments, max_bucket), ["key", "origin"]
        )
        # Materializing frees the chunk shuffle before the bucket shuffle is written.
        buckets = (
            workspace.save(candidates)
            .mapInArrow(_extract_segments, _BUCKETED_SCHEMA)
            .repartition("bucket")
        )
        search = functools.partial(_search_buckets, window)
        matches = buckets.sortWithinPartitions("bucket").mapInArrow(
            search, _MATCH_SCHEMA
        )
        matches, metrics = workspace.save_and_measure(matches, remaining="count(bytes)")
        yield matches.filter("bytes IS NULL").select("key", "start", "end")

        chunks = matches.filter("bytes IS NOT NULL").selectExpr(
            "key", "start AS origin", "bytes"
        )
        gram = window - (window - gram) // 8
        remaining = metrics["remaining"]


def _find_shared_segments(
    workspace: Workspace, segments: DataFrame, max_bucket: int
) -> DataFrame:
    """Collect each chunk's segments whose n-gram is repeated, and assign each to a bucket."""
    shared_grams = segments.groupBy("gram").count().filter("count > 1")
    shared_grams, metrics = workspace.save_and_measure(
        shared_grams, segments="sum(count)"
    )
    salter = JoinSalter(shared_grams, ["gram"], "count", metrics["segments"])
    num_buckets = ceil(col("count") / max_bucket)
    bucket = xxhash64("gram", pmod(xxhash64("key", "start"), num_buckets)).alias(
        "bucket"
    )
    segment = struct(
        "start", "length", "anchor", bucket, (num_buckets > 1).alias("split")
    )
    segments_by_chunk = salter.join(segments, shared_grams, "key", "start").groupBy(
        "key", "origin"
    )
    return segments_by_chunk.agg(collect_set(segment).alias("segments"))


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text", 4 * _SLICE_BYTES):
        hashes, counts = hash_words(batch["text"])
        codes = hashes.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
        encoded = arrays.to_binary_array(
            codes, arrays.lengths_to_offsets(counts * _WORD_BYTES)
        )
        yield pa.record_batch({"key": batch["key"], "bytes": encoded})


def _segment_chunks(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        segments = find_segments(data, offsets, window, gram)
        origins = batch["origin"].to_numpy()[segments.row]
        yield pa.record_batch(
            {
                "key": batch["key"].take(segments.row),
                "origin": origins,
                "start": origins + segments.start - offsets[segments.row],
                "length": segments.end - segments.start,
                "anchor": segments.anchor - segments.start,
                "gram": segments.gram,
                "run": segments.run_end - segments.start,
            }
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "bytes", 4 * _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        rows, segments = _explode_lists(batch["segments"])
        starts = segments.field("start").to_numpy()
        lengths = segments.field("length").to_numpy()
        positions = offsets[rows] + starts - batch["origin"].to_numpy()[rows]
        segment_bytes = data[arrays.expand_ranges(positions, lengths)]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "origin": starts,
                "bytes": arrays.to_binary_array(
                    segment_bytes, arrays.lengths_to_offsets(lengths)
                ),
                **{
                    name: segments.field(name) for name in ("anchor", "bucket", "split")
                },
            }
        )


def _search_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges (null ``bytes``) and segments for the next pass (non-null ``bytes``)."""
    for batch in arrays.rebatch_by_group(batches, "bucket", _SORT_BYTES):
        content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
        _, distinct_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        lengths = np.diff(arrays.flatten_bytes(batch["bytes"])[1])
        duplicate_rows = np.flatnonzero(counts[content_ids] > 1)
        yield _build_match_batch(batch, duplicate_rows, 0, lengths[duplicate_rows])

        is_split = batch["split"].to_numpy(zero_copy_only=False)[distinct_rows]
        yield _build_match_batch(
            batch,
            distinct_rows[is_split],
            0,
            lengths[distinct_rows[is_split]],
            with_bytes=True,
        )

        rows = distinct_rows[~is_split]
        buckets = batch["bucket"].to_numpy()
        is_bucket_start = arrays.is_run_start(buckets[rows])
        rows = rows[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        if len(rows):
            data, offsets = arrays.flatten_bytes(batch["bytes"].take(rows))
            anchors = batch["anchor"].to_numpy()[rows]
            positions = offsets[:-1] + anchors
            before, after = find_repeat_extents(
                data, offsets, positions, buckets[rows], window
            )
            is_match = before + after > 0
            yield _build_match_batch(
                batch,
                rows[is_match],
                (anchors - before)[is_match],
                (anchors + after)[is_match],
            )


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray | int,
    end: np.ndarray,
    with_bytes: bool = False,
) -> pa.RecordBatch:
    origins = batch["origin"].to_numpy()[rows]
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "start": origins + start,
            "end": origins + end,
            "bytes": (
                batch["bytes"].take(rows)
                if with_bytes
                else pa.nulls(len(rows), pa.binary())
            ),
        }
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove ``ranges`` from ``bytes``. Columns other than those and ``key`` pass through."""
    for batch in arrays.slice_batches(batches, "bytes", _SORT_BYTES):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        rows, ranges = _explode_lists(batch["ranges"])
        starts, ends = (
            offsets[rows] + ranges.field(name).to_numpy() for name in ("start", "end")
        )
        order = np.argsort(starts)
        rows, starts, ends = (
            rows[order],
            starts[order],
            np.maximum.accumulate(ends[order]),
        )
        is_span_start = arrays.is_run_start(rows) | (starts > np.roll(ends, 1))
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        keep_mask = np.ones(len(data), bool)
        keep_mask[arrays.expand_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        bounds = [starts - offsets[rows], ends - offsets[rows]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        passthrough = batch.drop_columns(["key", "bytes", "ranges"])
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(data[keep_mask], kept_offsets),
                **dict(zip(passthrough.column_names, passthrough.columns)),
            }
        )


def _explode_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's row index and the elements."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()
