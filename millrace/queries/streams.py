"""Queries that replay a stored table through a streaming job and return its final result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.storage import make_scratch_path
from millrace.sources.tables import read_table
from millrace.sources.wide_csv import read_header
from millrace.streaming import forms, rankings
from millrace.streaming.job import StreamJob
from millrace.streaming.replay import replay, replay_in_order


def stream_latest_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest message, with its remaining length and warning band."""
    return _run_backfill(
        read_table(spark, data_dir, "field_edits"), forms.latest_messages
    )


def stream_combined_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest quadratic coefficients and their discriminant."""
    return _run_backfill(
        read_table(spark, data_dir, "field_edits"), forms.discriminants
    )


def stream_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that changed a field's value, with late events reordered by sequence."""
    return _run_backfill(
        read_table(spark, data_dir, "field_edits"), forms.corrected_changes
    )


def stream_changes_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events as emitted on arrival, dropping late events."""
    edits = read_table(spark, data_dir, "field_edits")
    output_dir = make_scratch_path(spark, "stream")
    job_factory = partial(forms.changes_as_they_arrive, output=output_dir)
    return replay_in_order(edits, "received_at", f"{output_dir}/inbox", job_factory)


def stream_term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published term ranking."""
    return _run_backfill(
        read_table(spark, data_dir, "article_lines"), rankings.term_ranking
    )


def stream_best_child_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best answer score for each answered question."""
    return _run_backfill(
        read_table(spark, data_dir, "postings"), rankings.best_answer_scores
    )


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published ranking of top posts about either product family."""
    return _run_backfill(
        read_table(spark, data_dir, "feed_pages"), rankings.trending_posts
    )


def stream_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published cohort means."""
    lines = read_table(spark, data_dir, "survey_lines")
    return _run_backfill(
        lines, partial(rankings.cohort_means, header=read_header(lines))
    )


def _run_backfill(
    df: DataFrame, job_factory: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    output_dir = make_scratch_path(df.sparkSession, "stream")
    job_factory(replay(df, f"{output_dir}/inbox"), output_dir).catch_up()
    # The stream ran in a separate SparkSession, so rebuild the job to read in the caller's session.
    input_stream = df.sparkSession.readStream.schema(df.schema).parquet(
        f"{output_dir}/inbox"
    )
    return job_factory(input_stream, output_dir).result()
