"""Arrow-based transfer of large values (tiles, files, full texts) between Spark and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.partitions import spread

_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 19


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Use ``mapInArrow`` to apply a function that processes one large row at a time.

    Array columns are passed as NumPy views of the Arrow batch. Output is flushed every few
    megabytes, so task memory usage does not grow with partition size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*map(_column_to_values, batch.columns))
        ):
            buffer.append(row)
            buffer_bytes += sum(map(_estimate_bytes, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[..., list[tuple]], schema: str
) -> DataFrame:
    """Use ``applyInArrow`` to call ``func`` with each group's key and its other columns.

    The other columns are passed as NumPy arrays. Each group is loaded into memory, so the caller
    must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        arrays = (column.to_numpy() for column in group.drop_columns(key).columns)
        result = func(group[key][0].as_py(), *arrays)
        return pa.Table.from_batches([_to_record_batch(result, arrow_schema)])

    return spread(df, key).groupBy(key).applyInArrow(process_group, schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    batch = _to_record_batch(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema).coalesce(
        1
    )


def extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code point of every character, treating nulls as empty strings."""
    texts = texts.fill_null("")
    code_points = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    return np.repeat(np.arange(len(texts)), pc.utf8_length(texts)), code_points


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Return row slices small enough for several per-character arrays to fit in memory.

    A single row is never split, even if it exceeds the chunk size.
    """
    chunk_ids = np.cumsum(pc.binary_length(texts).fill_null(0)) // _CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return list(map(slice, boundaries, boundaries[1:]))


def _column_to_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type):
        values = column.values.to_numpy()
        offsets = column.offsets.to_pylist()
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]
    return column.to_pylist()


def _estimate_bytes(value: object) -> int:
    if isinstance(value, np.ndarray):
        return 8 + value.nbytes
    return 8 + (len(value) if isinstance(value, (bytes, bytearray, str, list)) else 0)


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)
