"""Merge, filter and rank short posts, using the exact text as the deduplication key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr

from millrace.defaults import KEYWORDS
from millrace.functions.text import contains_any
from millrace.operators.ordering import first_per_key
from millrace.operators.sets import anti_join
from millrace.plans.lineage import checkpoint

# Deduplication keeps the maximum of this struct: the last feed by name, then its earliest post.
# Bitwise NOT reverses the sort order without overflowing.
_POST_PRECEDENCE = "struct(feed, ~page_id AS page_age, ~pos AS post_age, retweets)"


def retweet_rank_order() -> list[Column]:
    """Return the sort order for ranking distinct texts: retweets descending, then text."""
    return [desc("retweets"), asc("text")]


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return ``text, feed, retweets`` of the highest-precedence post for each text.

    Supports both batch and streaming DataFrames.
    """
    deduplicated_df = posts.groupBy("text").agg(
        expr(f"max({_POST_PRECEDENCE}) AS claim")
    )
    return deduplicated_df.select("text", "claim.feed", "claim.retweets")


def merge_feeds(posts: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_posts`, adding ``n_feeds``, the number of feeds with the text."""
    per_feed_df = posts.groupBy("text", "feed").agg(
        expr(f"max({_POST_PRECEDENCE}) AS claim")
    )
    merged_df = per_feed_df.groupBy("text").agg(
        F.max("claim").alias("claim"), count("*").alias("n_feeds")
    )
    return merged_df.select("text", "claim.feed", "claim.retweets", "n_feeds")


def deduplicate_matching_posts(
    posts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return deduplicated posts containing any keyword. Filtering first reduces the shuffle."""
    return deduplicate_posts(posts.filter(contains_any("text", keywords)))


def get_top_post_per_feed(posts: DataFrame) -> DataFrame:
    """Return each feed's most retweeted post; ``overall`` flags the top post across all feeds."""
    order = [expr("~retweets"), "text", "page_id", "pos"]
    top_posts = checkpoint(first_per_key(posts, ["feed"], order))
    top_feeds = [row.feed for row in top_posts.orderBy(*order).select("feed").take(1)]
    return top_posts.withColumn("overall", col("feed").isin(top_feeds))


def exclude_largest_feed_texts(posts: DataFrame) -> DataFrame:
    """Drop posts whose text appears in the feed with the most posts."""
    posts = checkpoint(posts)
    feed_counts = posts.groupBy("feed").count().orderBy(desc("count"), "feed")
    largest_feeds = [row.feed for row in feed_counts.take(1)]
    return anti_join(
        posts, posts.filter(col("feed").isin(largest_feeds)).select("text")
    )
