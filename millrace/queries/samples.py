"""Deterministic sampling queries over lines, postings and pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.defaults import TERMS
from millrace.operators import sampling
from millrace.operators.palettes import DEFAULT_NUM_COLOURS
from millrace.operators.question_clusters import DEFAULT_NUM_CLUSTERS
from millrace.operators.threads import IS_QUESTION
from millrace.queries.threads import read_export_lines, read_stored_postings
from millrace.sources.tables import read_table


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the export lines."""
    return sampling.sample_fraction(
        read_export_lines(spark, data_dir), ["line_no"], 0.1
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ``DEFAULT_NUM_CLUSTERS`` postings without replacement."""
    postings = read_stored_postings(spark, data_dir).select(
        "id", "posting_type", "score", "tag"
    )
    return sampling.sample_exact(postings, ["id"], DEFAULT_NUM_CLUSTERS, seed=42)


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one pixel per palette colour, with replacement."""
    pixels = read_table(spark, data_dir, "pixels")
    key_columns = ["image_id", "x", "y"]
    return sampling.sample_with_replacement(
        pixels, key_columns, DEFAULT_NUM_COLOURS, seed=7
    )


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample with the same number of questions per tag."""
    questions = (
        read_stored_postings(spark, data_dir)
        .filter(IS_QUESTION)
        .select("id", "tag", "score")
    )
    return sampling.sample_per_group(
        questions, ["id"], "tag", TERMS, DEFAULT_NUM_CLUSTERS
    )
