"""Character frequency counts, Huffman code fitting, and text encoding and decoding."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from operator import attrgetter, getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    inline,
    inline_outer,
    length,
    lit,
    row_number,
    struct,
    try_divide,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from millrace.plans.batches import extract_code_points, split_into_chunks, map_rows
from millrace.plans.lineage import stage_as_parquet
from millrace.plans.skew import join_lookup

# Number of texts counted at once. Each chunk builds a dense count matrix with one row per text.
_TEXTS_PER_CHUNK = 256


def build_text_histograms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``histogram``, an array of each ``symbol`` and its count ``n``.

    Counting in NumPy avoids exploding to one row per character. Null text is treated as empty.
    """
    passthrough_schema = StructType(
        [field for field in texts.schema if field.name != "text"]
    )

    def add_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_CHUNK):
                chunk = batch.slice(start, _TEXTS_PER_CHUNK)
                histograms = _count_symbols(chunk["text"])
                yield chunk.append_column("histogram", histograms).drop_columns("text")

    histogram_type = DataType.fromDDL("array<struct<symbol: string, n: bigint>>")
    return texts.mapInArrow(
        add_histograms, passthrough_schema.add("histogram", histogram_type)
    )


def sum_symbol_weights(histograms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the histogram counts into a total ``weight`` per group and ``symbol``."""
    counts = histograms.select(*by, inline("histogram"))
    return counts.groupBy(*by, "symbol").agg(F.sum("n").alias("weight"))


def rank_symbols(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each group's symbols by ascending weight. The Unicode range bounds the group size."""
    window = Window.partitionBy(*by).orderBy("weight", "symbol")
    return weights.withColumn("rank", row_number().over(window))


def fit_codes(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each symbol's Huffman ``code`` within its group, as a string of 0s and 1s."""

    def fit_group(alphabet: pa.Table) -> pa.Table:
        alphabet = alphabet.sort_by([("weight", "ascending"), ("symbol", "ascending")])
        return alphabet.append_column(
            "code", [_build_huffman_codes(alphabet["weight"].to_pylist())]
        )

    grouped = weights.withColumn("_group", struct(*by, lit(0).alias("_all")))
    schema = StructType([*grouped.schema, StructField("code", StringType())])
    return grouped.groupBy("_group").applyInArrow(fit_group, schema).drop("_group")


def compute_encoded_sizes(texts: DataFrame, key: str, by: str) -> DataFrame:
    """Compute ``n_symbols, n_bits, bits_per_symbol`` for each text using its group's codes.

    The input is scanned once. Its histograms are staged and reused to fit codes and compute sizes.
    """
    histograms = stage_as_parquet(
        build_text_histograms(texts.select(key, by, "text")), "histograms"
    )
    # Wrap the group column in a struct to make the join null-safe.
    group_key = struct(by).alias("_group")
    codes = fit_codes(sum_symbol_weights(histograms, [by]), [by])
    code_lengths = codes.select(group_key, "symbol", length("code").alias("bits"))
    counts = histograms.select(key, by, group_key, inline_outer("histogram"))
    return (
        join_lookup(counts, code_lengths, ["_group", "symbol"], "left")
        .groupBy(key, by)
        .agg(
            expr("coalesce(sum(n), 0) AS n_symbols"),
            expr("coalesce(sum(n * bits), 0) AS n_bits"),
        )
        .withColumn("bits_per_symbol", try_divide("n_bits", "n_symbols"))
    )


def collect_code_table(codes: DataFrame) -> dict[str, str]:
    """Collect one group's codes into a symbol-to-code dict. The Unicode range bounds its size."""
    return dict(codes.select("symbol", "code").collect())


def encode_texts(texts: DataFrame, code_table: Mapping[str, str]) -> DataFrame:
    """Replace ``text`` with ``n_bits`` and an encoded ``payload`` (MSB first, zero-padded)."""
    symbols = sorted(code_table)
    symbol_index = np.full(ord(max(symbols, default="\0")) + 1, -1, np.int32)
    symbol_index[list(map(ord, symbols))] = range(len(symbols))
    # The codes are followed by the eight possible byte-alignment paddings (0 to 7 zero bits).
    bit_strings = [
        *map(code_table.get, symbols),
        *("0" * n_zeros for n_zeros in range(8)),
    ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = pa.array(bit_strings)
        bit_lengths = np.array(list(map(len, bit_strings)))
        for chunk in (
            batch[span]
            for batch in batches
            for span in split_into_chunks(batch["text"])
        ):
            row_ids, code_points = extract_code_points(chunk["text"])
            symbol_ids = symbol_index[code_points]
            n_bits = np.bincount(row_ids, bit_lengths[symbol_ids], len(chunk)).astype(
                np.int64
            )
            ends = np.searchsorted(row_ids, np.arange(len(chunk)), "right")
            bits = lookup.take(
                np.insert(symbol_ids, ends, len(symbols) + -n_bits % 8)
            ).buffers()[2]
            offsets = np.append(0, np.cumsum((n_bits + 7) // 8)).astype(np.int32)
            packed = np.packbits(np.frombuffer(bits or b"", np.uint8) & 1)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
            payloads = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
            encoded = chunk.append_column("n_bits", pa.array(n_bits))
            yield encoded.append_column("payload", payloads).drop_columns("text")

    passthrough_schema = texts.drop("text").schema
    return texts.mapInArrow(
        encode_batches, f"{passthrough_schema.toDDL()}, n_bits bigint, payload binary"
    )


def decode_texts(encoded: DataFrame, code_table: Mapping[str, str]) -> DataFrame:
    """Replace ``n_bits`` and ``payload`` with the decoded ``text``."""
    passthrough_schema = encoded.drop("n_bits", "payload").schema
    symbols_by_code = {code: symbol for symbol, code in code_table.items()}

    def decode_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        initial_state = _DecoderState("", symbols_by_code, {})
        for *passthrough, n_bits, payload in rows:
            full_bytes, tail_bits = divmod(n_bits, 8)
            *states, last_state = accumulate(
                payload[:full_bytes], getitem, initial=initial_state
            )
            text = "".join(map(getitem, map(attrgetter("completed"), states), payload))
            yield *passthrough, text + (
                last_state.read(payload[full_bytes], tail_bits)[0] if tail_bits else ""
            )

    schema = f"{passthrough_schema.toDDL()}, text string"
    return map_rows(
        encoded.select(*passthrough_schema.names, "n_bits", "payload"),
        decode_rows,
        schema,
    )


class _DecoderState(dict):
    """Decoder state for a pending bit prefix. Lazily maps each input byte to the next state."""

    def __init__(
        self,
        pending: str,
        symbols_by_code: Mapping[str, str],
        state_cache: dict[str, _DecoderState],
    ) -> None:
        self._pending = pending
        self._symbols = symbols_by_code
        self._known = state_cache
        self.completed: dict[int, str] = {}

    def read(self, byte: int, n_bits: int = 8) -> tuple[str, str]:
        """Decode the first ``n_bits`` of a byte and return the symbols and the pending bits."""
        decoded, pending = "", self._pending
        for bit in f"{byte:08b}"[:n_bits]:
            pending += bit
            if pending in self._symbols:
                decoded = decoded + self._symbols[pending]
                pending = ""
        return decoded, pending

    def __missing__(self, byte: int) -> _DecoderState:
        self.completed[byte], pending = self.read(byte)
        self[byte] = self._known.setdefault(
            pending, _DecoderState(pending, self._symbols, self._known)
        )
        return self[byte]


def _count_symbols(texts: pa.Array) -> pa.ListArray:
    row_ids, code_points = extract_code_points(texts)
    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_index = np.zeros(code_points.max(initial=0) + 1, np.int32)
    symbol_index[alphabet] = np.arange(len(alphabet))
    counts = np.bincount(row_ids * len(alphabet) + symbol_index[code_points])
    row_starts = np.arange(len(texts) + 1) * len(alphabet)
    nonzero = np.flatnonzero(counts)
    symbols = pa.array(map(chr, alphabet), pa.string()).take(
        nonzero % max(1, len(alphabet))
    )
    entries = pa.StructArray.from_arrays(
        [symbols, pa.array(counts[nonzero])], ["symbol", "n"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(nonzero, row_starts).astype(np.int32), entries
    )


def _build_huffman_codes(weights: Sequence[int]) -> list[str]:
    """Build Huffman codes for ascending weights. On ties, the latest merged node comes first."""
    if len(weights) == 1:
        return ["0"]
    # Node IDs break ties: leaves count up from 0 and merged nodes count down from -1.
    heap = [(weight, leaf) for leaf, weight in enumerate(weights)]
    children = {}
    while len(heap) > 1:
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parent = -len(children) - 1
        children[parent] = left, right
        heapq.heappush(heap, (left_weight + right_weight, parent))
    codes = {heap[0][1]: ""}
    for parent, (left, right) in reversed(children.items()):
        codes[left], codes[right] = codes[parent] + "0", codes[parent] + "1"
    return [codes[leaf] for leaf in range(len(weights))]
