"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(_WORD_PATTERN))).cast("long")


def document_key(*extra_cols: ColumnOrName) -> Column:
    """Build a non-null join ``key`` that distinguishes documents even with null or duplicate ids.

    The key is a struct of ``doc_id`` and a hash of the text and any ``extra_cols``.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text", *extra_cols).alias("content")).alias("key")


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(key, struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by its id's checksum."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
