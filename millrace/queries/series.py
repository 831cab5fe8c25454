"""Prefix scan queries over event values and parentheses in article text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.numbers import is_finite
from millrace.operators import series
from millrace.queries.articles import read_parsed_articles
from millrace.sources.tables import read_table

EVENT_ORDER = ("ts", "event_id", "value")


def running_max_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of ``value / pos`` (line of sight) for each user."""
    user_events = _read_events(spark, data_dir).filter("user_id IS NOT NULL")
    max_ratios = series.compute_line_of_sight(user_events, EVENT_ORDER, by=["user_id"])
    return max_ratios.select("user_id", "pos", "value", "max_ratio")


def global_prefix_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of ``value / pos`` (line of sight) across all events."""
    max_ratios = series.compute_line_of_sight(
        _read_events(spark, data_dir).drop("user_id"), EVENT_ORDER
    )
    return max_ratios.select("pos", "event_id", "value", "max_ratio")


def nesting_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the parentheses in each article are balanced."""
    return series.compute_nesting_per_text(
        read_parsed_articles(spark, data_dir).select("line_no", "text")
    )


def global_nesting_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative nesting depth and balance of the corpus after each article."""
    return series.compute_nesting_across_texts(
        read_parsed_articles(spark, data_dir), ["line_no"]
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").select("user_id", *EVENT_ORDER)
    return events.filter("ts IS NOT NULL").filter(is_finite("value"))
