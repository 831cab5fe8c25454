"""Jobs that merge, rank and export feeds of short posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.defaults import KEYWORDS
from millrace.functions.text import contains_any
from millrace.operators.ordering import rank_rows
from millrace.operators.posts import merge_feeds, retweet_rank_order, deduplicate_posts
from millrace.plans.storage import store
from millrace.sinks.json_lines import read_posts, write_posts
from millrace.sources.feeds import parse_posts
from millrace.sources.quarantine import get_valid_rows, quarantine_invalid_rows


def rank_trending(
    pages: DataFrame,
    output: str,
    *,
    keywords: Sequence[str] = KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate the posts that contain a keyword and write their full ranking in order."""
    parsed_df = parse_posts(pages)
    filtered_df = parsed_df.filter(
        parsed_df.problem.isNotNull() | contains_any("text", keywords)
    )
    posts = quarantine_invalid_rows(filtered_df, f"{output}/posts", strict)
    return store(
        rank_rows(deduplicate_posts(posts), retweet_rank_order()), f"{output}/ranking"
    )


def store_merged_feeds(pages: DataFrame, output: str) -> DataFrame:
    """Merge all feeds and write the texts. On conflict, the last feed by name takes precedence."""
    return store(merge_feeds(get_valid_rows(parse_posts(pages))), f"{output}/texts")


def export_posts(pages: DataFrame, output: str) -> DataFrame:
    """Export all valid posts as JSON Lines and read them back."""
    write_posts(get_valid_rows(parse_posts(pages)), f"{output}/posts-jsonl")
    return read_posts(pages.sparkSession, f"{output}/posts-jsonl")
