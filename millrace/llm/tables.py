"""Schemas and reader for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import read_with_min_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_with_min_parallelism(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
