"""Read and write posts as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Counts are formatted like 51.0. Use a decimal to avoid a double's scientific notation (5.1E7).
_COUNT_TYPE = "decimal(11, 1)"
_EXPORT_SCHEMA = f"user string, text string, retweets {_COUNT_TYPE}"


def write_posts(posts: DataFrame, output_dir: str) -> None:
    """Write one JSON object per post, with the fields ``user``, ``text`` and ``retweets``."""
    retweets_expr = f"CAST(retweets AS {_COUNT_TYPE}) AS retweets"
    records = posts.selectExpr("feed AS user", "text", retweets_expr)
    records.write.json(output_dir, mode="overwrite")


def read_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported posts as ``feed, text, retweets``, failing on malformed records."""
    records = spark.read.json(input_dir, schema=_EXPORT_SCHEMA, mode="FAILFAST")
    return records.selectExpr("`user` AS feed", "text", "int(retweets) AS retweets")
