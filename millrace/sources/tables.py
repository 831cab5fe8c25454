"""Schemas and readers for the stored input tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.storage import get_file_count_and_size

_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "article_lines": _LINES_SCHEMA,
    "posting_lines": _LINES_SCHEMA,
    "survey_lines": _LINES_SCHEMA,
    "word_list": "line_no bigint, word string",
    "postings": (
        "id bigint, posting_type int, accepted_answer bigint, parent_id bigint, score int, "
        "tag string"
    ),
    "feed_pages": "page_id bigint, feed string, fetched_at timestamp, body string",
    "image_files": "file_id bigint, file_bytes binary",
    "pixels": "image_id bigint, x int, y int, argb int",
    "bodies": (
        "body_id bigint, snapshot_id bigint, mass double, x double, y double, xspeed double, "
        "yspeed double"
    ),
    "terrains": "terrain_id bigint, layout string",
    "edges": "src bigint, dst bigint, move_label string, allowed boolean",
    "field_edits": (
        "session_id bigint, seq bigint, field_name string, field_value string, "
        "received_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}

# Tables with raw or large values, where processing a row costs more than shuffling it.
_CPU_INTENSIVE_TABLES = {
    "article_lines",
    "posting_lines",
    "survey_lines",
    "feed_pages",
    "image_files",
    "terrains",
    "documents",
    "embeddings",
}
_MIN_BYTES_PER_TASK = 96 << 10
_BYTES_PER_SPLIT = 32 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` using the schema declared for ``table_name``."""
    if table_name in _CPU_INTENSIVE_TABLES:
        return read_with_min_parallelism(spark, path, SCHEMAS[table_name])
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_with_min_parallelism(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if its input splits would leave most cores idle.

    A table with enough files or bytes to saturate the cluster is never shuffled here.
    """
    df = spark.read.schema(schema).parquet(path)
    file_count, total_bytes = get_file_count_and_size(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * max(1, file_count, total_bytes // _BYTES_PER_SPLIT)
        else df
    )
