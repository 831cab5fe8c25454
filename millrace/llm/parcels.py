"""Shuffle NumPy records as batched messages: one Spark row per sending task and target shard.

A record of a few bytes would take about fifty as its own row. Messages are packed and unpacked with
vectorized operations, so they cost no more than plain rows even when there are so many shards that
each message holds a single record.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.arrays import to_binary_array, flatten_bytes, is_run_start

# ``unpacked`` is the decompressed size of ``records`` in bytes, or 0 if they are not compressed.
MESSAGE_SCHEMA = "kind string, shard long, sender long, records binary, unpacked long"

_COMPRESSION_THRESHOLD_BYTES = 16 << 10


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id, using the smallest dtype that fits for faster sorting."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def build_messages(
    kind: str, records: np.ndarray, shard_ids: np.ndarray | int, sender: int
) -> pa.RecordBatch:
    """Pack records, in order, into one message per shard. A scalar shard id applies to them all."""
    if np.ndim(shard_ids) == 0:
        starts = np.array([0])
        shard_ids = np.array([shard_ids])
    else:
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(is_run_start(shard_ids[order]))
        records = records.take(order)
        shard_ids = shard_ids[order[starts]]
    offsets = np.append(starts, len(records)) * records.itemsize
    payloads, decompressed_sizes = to_binary_array(records, offsets), np.zeros(
        len(starts), np.int64
    )
    if records.nbytes > _COMPRESSION_THRESHOLD_BYTES * len(starts):
        payloads = pa.array(
            [
                pa.compress(payload.as_buffer(), "zstd", asbytes=True)
                for payload in payloads
            ]
        )
        decompressed_sizes = np.diff(offsets)
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(starts)),
            "shard": shard_ids.astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "records": payloads,
            "unpacked": decompressed_sizes,
        }
    )


class ShardInbox:
    """The messages received by one shard, read in sender order."""

    def __init__(self, messages: pa.Table) -> None:
        self._parcels = messages
        self.shard: int = messages["shard"][0].as_py()

    def read(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return all records of the given kind."""
        return self._open(kind, dtype)[0]

    def keep(self, kind: str, records: np.ndarray) -> pa.RecordBatch:
        """Build a message to this shard that carries records over to a later step."""
        return build_messages(kind, records, self.shard, self.shard)

    def answer(
        self, kind: str, dtype: np.dtype, handler: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        """Build replies to the senders, with one record of the same kind per request record."""
        requests, senders, counts = self._open(kind, dtype)
        return build_messages(
            kind, handler(requests), np.repeat(senders, counts), self.shard
        )

    def replies(
        self, kind: str, dtype: np.dtype, target_shards: np.ndarray
    ) -> np.ndarray:
        """Return the replies to requests sent to ``target_shards``, in original request order."""
        inverse_order = np.empty(len(target_shards), np.intp)
        inverse_order[np.argsort(target_shards, kind="stable")] = np.arange(
            len(target_shards)
        )
        return self.read(kind, dtype).take(inverse_order)

    def _open(
        self, kind: str, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = np.flatnonzero(pc.equal(self._parcels["kind"], kind).to_numpy())
        indices = indices[
            np.argsort(self._parcels["sender"].to_numpy()[indices], kind="stable")
        ]
        senders, decompressed_sizes = (
            self._parcels[c].to_numpy()[indices] for c in ("sender", "unpacked")
        )
        records = self._parcels["records"].take(indices).combine_chunks()
        if decompressed_sizes.any():
            records = pa.array(
                map(_decompress_records, records, decompressed_sizes), pa.binary()
            )
        data, offsets = flatten_bytes(records)
        return data.view(dtype), senders, np.diff(offsets) // np.dtype(dtype).itemsize


ShardHandler = Callable[[ShardInbox], Iterable[pa.RecordBatch]]


def _decompress_records(records: pa.BinaryScalar, size: int) -> bytes:
    if not size:
        return records.as_py()
    return pa.decompress(records.as_buffer(), size, "zstd", asbytes=True)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages whose kind is in ``kinds``."""
    return messages.filter(col("kind").isin(*kinds))


def deliver(
    handler: ShardHandler,
    num_shards: int,
    *message_dfs: DataFrame,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Run ``handler`` in one task per non-empty shard, whose messages must fit in task memory."""

    def process_shard(messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(handler(ShardInbox(messages)))

    columns = "kind", "shard", "sender", "records", "unpacked", "int(shard) AS task"
    all_messages = functools.reduce(
        DataFrame.union, (df.selectExpr(*columns) for df in message_dfs)
    )
    return (
        all_messages.repartitionById(num_shards, "task")
        .groupBy("task")
        .applyInArrow(process_shard, schema)
    )
