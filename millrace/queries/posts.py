"""Queries that load, merge, filter, rank and export feeds of short posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.defaults import FIRST_KEYWORDS, SECOND_KEYWORDS
from millrace.functions.text import contains_any, remaining_length, warning_level
from millrace.jobs import posts as jobs
from millrace.jobs.ingest import load_posts
from millrace.operators import posts
from millrace.operators.ordering import first_per_key
from millrace.plans.storage import make_scratch_path
from millrace.sources.feeds import parse_posts
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.tables import read_table


def read_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed pages into a post table and return it."""
    return load_posts(
        _read_feed_pages(spark, data_dir), make_scratch_path(spark, "posts")
    )


def write_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts as JSON Lines and read them back."""
    return jobs.export_posts(
        _read_feed_pages(spark, data_dir), make_scratch_path(spark, "export")
    )


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by feed and text, keeping the first occurrence."""
    deduplicated_df = first_per_key(
        _read_posts(spark, data_dir), ["feed", "text"], ["page_id", "pos"]
    )
    return deduplicated_df.select("feed", "text", "retweets", "page_id", "pos")


def union_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feeds, deduplicate by text and write the result."""
    return jobs.store_merged_feeds(
        _read_feed_pages(spark, data_dir), make_scratch_path(spark, "texts")
    )


def filter_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching either product family's keywords, with a match flag for each."""
    keyword_flags = {
        "in_first": contains_any("text", FIRST_KEYWORDS),
        "in_second": contains_any("text", SECOND_KEYWORDS),
    }
    return (
        _read_posts(spark, data_dir)
        .withColumns(keyword_flags)
        .filter("in_first OR in_second")
    )


def remove_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude posts whose text appears in the feed with the most posts."""
    return posts.exclude_largest_feed_texts(_read_posts(spark, data_dir))


def top_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most retweeted post per feed and flag the top post overall."""
    top_posts_df = posts.get_top_post_per_feed(_read_posts(spark, data_dir))
    return top_posts_df.select("feed", "page_id", "pos", "text", "retweets", "overall")


def length_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's remaining characters under the length limit and its warning level."""
    remaining = remaining_length("text").alias("remaining")
    remaining_df = _read_posts(spark, data_dir).select("page_id", "pos", remaining)
    return remaining_df.withColumn("band", warning_level("remaining"))


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated posts about either product family, ordered by retweets descending."""
    return posts.deduplicate_matching_posts(_read_posts(spark, data_dir)).orderBy(
        *posts.retweet_rank_order()
    )


def trending_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from JSON pages to a stored table of ranked posts."""
    return jobs.rank_trending(
        _read_feed_pages(spark, data_dir), make_scratch_path(spark, "trending")
    )


def _read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(parse_posts(_read_feed_pages(spark, data_dir)))
