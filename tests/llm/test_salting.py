"""Tests for salting skewed join keys to spread them across tasks."""

from pyspark.sql.functions import spark_partition_id

from millrace.llm.salting import JoinSalter
from millrace.plans.partitions import SHUFFLE_PARTITIONS_KEY
from tests.support import assert_same_rows, settings, table

FORCE_SHUFFLE_CONF = {
    SHUFFLE_PARTITIONS_KEY: 16,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_hot_key_does_not_skew_partitions(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    counts_df = df.groupBy("key").count()
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = JoinSalter(counts_df, ["key"], "count", 9_000).join(
            df, counts_df, "id"
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 9_000
    assert max(partition_sizes.values()) < 2 * 9_000 / 16


def test_salted_join_matches_unsalted_join(spark):
    keys = ["crowded"] * 40 + ["rare", "unlisted", "unmatched"] + [None] * 20
    left_df = table(spark, "id long, key string", list(enumerate(keys)))
    right_keys = ["crowded", "crowded", "rare", "unlisted", "absent", None]
    right_df = table(spark, "partner long, key string", list(enumerate(right_keys)))
    counts_df = left_df.filter("NOT key <=> 'unlisted'").groupBy("key").count()
    joined_df = JoinSalter(counts_df, ["key"], "count", len(keys) - 1).join(
        left_df, right_df, "id"
    )
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
