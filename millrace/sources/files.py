"""Read raw files into DataFrames that match the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, make_valid_utf8

from millrace.errors import InputError
from millrace.operators.ordering import rank_rows, running_sum, prefix_scan
from millrace.plans.lineage import stage_as_parquet
from millrace.plans.skew import join_lookup
from millrace.plans.storage import glob_paths
from millrace.sources.listing import list_files, list_files_with_ids, with_content
from millrace.sources.tables import read_parquet

# Spark reports file paths as percent-encoded URIs.
_DECODED_PATH_SQL = (
    "regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
)
_SPLIT_LINES_SQL = (
    r"split(regexp_replace(string(content), r'(\r\n?|\n)\z', ''), r'\r\n?|\n')"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no, line``, numbered from 0 by file path and position in the file.

    Lines are numbered within each input split and offset by the line counts of earlier splits,
    so the text is not shuffled. It is staged because splits depend on the number of executors,
    and both passes must see the same ones. Files that Spark's reader skips because of their
    names are each read whole, as a single split.
    """
    split_keys = ["path", "split_start"]
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        f"{_DECODED_PATH_SQL} AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "make_valid_utf8(value) AS line",
    )
    lines = stage_as_parquet(lines, "lines")
    skipped_files = list_files(spark, path).join(
        lines.select("path").distinct(), "path", "anti"
    )
    fallback_df = with_content(skipped_files, compression="detect").filter(
        "length(content) > 0"
    )
    fallback_df = fallback_df.selectExpr(
        "path", "0L", f"posexplode({_SPLIT_LINES_SQL}) AS (row_id, line)"
    )
    lines = lines.union(fallback_df.withColumn("line", make_valid_utf8("line")))
    split_stats = lines.groupBy(*split_keys).agg(
        expr("count(*) AS n"), expr("min(row_id) AS first_id")
    )
    offsets = prefix_scan(
        split_stats, split_keys, running={"lines_so_far": running_sum("n")}
    )
    offsets = offsets.selectExpr(
        *split_keys, "lines_so_far - n - first_id AS id_offset"
    )
    return join_lookup(lines, offsets, split_keys).selectExpr(
        "row_id + id_offset AS line_no", "line"
    )


def read_word_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary with one word per line, without normalising the words."""
    return read_lines(spark, path).withColumnRenamed("line", "word")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file or table as ``position, word``, numbered consecutively from 1."""
    numbered = rank_rows(read_input(spark, path, "word_list"), ["line_no"], "position")
    return numbered.select("position", "word")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON pages recursively from ``<path>/<feed>``. Path order is publication order."""
    return with_content(list_files_with_ids(spark, path, "page_id")).selectExpr(
        "page_id",
        "coalesce(branch, element_at(split(path, '/'), -2)) AS feed",
        "timestamp_micros(modified) AS fetched_at",
        "make_valid_utf8(string(content)) AS body",
        "path",
    )


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of image files."""
    files = with_content(list_files_with_ids(spark, path, "file_id"))
    return files.selectExpr("file_id", "content AS file_bytes", "path")


def read_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one text grid per file."""
    files = with_content(list_files_with_ids(spark, path, "terrain_id"))
    return files.selectExpr(
        "terrain_id", "make_valid_utf8(string(content)) AS layout", "path"
    )


_RAW_READERS = {
    "article_lines": read_lines,
    "posting_lines": read_lines,
    "survey_lines": read_lines,
    "word_list": read_word_files,
    "feed_pages": read_feed_files,
    "image_files": read_image_files,
    "terrains": read_grid_files,
}


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet if the path ends in ``.parquet``, else from raw files.

    Tables without a raw reader are always read as Parquet.
    """
    if not glob_paths(spark, path):
        raise InputError(f"the {table_name} input is missing: {path}")
    if path.rstrip("/").endswith(".parquet") or table_name not in _RAW_READERS:
        return read_parquet(spark, path, table_name)
    return _RAW_READERS[table_name](spark, path)
