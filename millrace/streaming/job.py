"""Shared helpers for running streaming jobs and writing their micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.plans.partitions import SHUFFLE_PARTITIONS_KEY
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.quarantine import get_invalid_rows

_POLL_SECONDS = 1

# The queries keep one state row per key, which requires a disk-backed state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_session(
    spark: SparkSession, num_partitions: int | None = None
) -> SparkSession:
    """Clone the session for one stream, using RocksDB unless another state store is configured.

    ``num_partitions`` sets the number of state partitions, which Spark fixes on a job's first run.
    It defaults to the session's number of shuffle partitions.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _ROCKSDB_STATE_CONF.items():
        session.conf.set(key, spark.conf.get(key, value))
    if num_partitions:
        session.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)
    return session


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries, with a callable that reads its stored result at any time."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        self._run(availableNow=True)
        return self.result()

    def follow(self, interval: str = "1 minute") -> None:
        """Process new input at each trigger interval, until a query fails or all are stopped."""
        self._run(processingTime=interval)

    def _run(self, **trigger: bool | str) -> None:
        active_queries = []
        try:
            for writer in self.writers:
                active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()


def foreach_batch_idempotent(
    stream_df: DataFrame,
    output_mode: str,
    output: str,
    commit_table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` for each batch that is not yet committed.

    As its last step, ``write_batch`` must record the batch id in ``commit_table``. After a restart,
    Spark may replay its last batch. An already committed batch goes to the noop sink, because
    Spark still has to compute it to update its own state.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = commit_table.version()
        if batch_id > last_committed_id:
            write_batch(batch_df, batch_id)
        elif batch_id == last_committed_id:
            batch_df.write.save(format="noop", mode="append")
        else:
            raise RuntimeError(
                f"{commit_table.path} is ahead of the progress saved in {output}"
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_if_uncommitted
    )
    return writer.option("checkpointLocation", f"{output}/progress/result")


def create_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], output: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregation's updated rows into the ``result`` table."""
    schema = aggregated_df.schema.toNullable().toDDL()
    table = KeyedTable(aggregated_df.sparkSession, f"{output}/result", schema, keys)
    writer = foreach_batch_idempotent(
        aggregated_df, "update", output, table, table.upsert
    )
    return StreamJob([writer], table.read)


def build_quarantine_writer(parsed_df: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that appends invalid rows to the ``quarantine`` directory, exactly once."""
    writer = (
        get_invalid_rows(parsed_df)
        .writeStream.format("parquet")
        .option("path", f"{output}/quarantine")
    )
    return writer.option("checkpointLocation", f"{output}/progress/quarantine")
