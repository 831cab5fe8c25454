"""Set operations on DataFrames of keys.

Each set operation is a single aggregation over both inputs, so keys are deduplicated map-side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace.functions.columns import ColumnOrName
from millrace.operators.ordering import first_per_key
from millrace.plans.skew import join_skewed


def union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in either DataFrame."""
    return left.unionByName(right).distinct()


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames."""
    return (
        _flag_membership(left, right).filter("_first AND _second").select(*left.columns)
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in ``left`` but not in ``right``."""
    return _flag_membership(left, right).filter("NOT _second").select(*left.columns)


def image(df: DataFrame, expr: Column) -> DataFrame:
    """Return the distinct values of ``expr`` evaluated over ``df``."""
    return df.select(expr).distinct()


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys_df`` (join key columns only), preserving duplicates."""
    return join_skewed(df, keys_df.distinct(), keys_df.columns, "semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df`` (join key columns only), preserving duplicates."""
    return join_skewed(df, keys_df.distinct(), keys_df.columns, "anti").select(
        *df.columns
    )


def upsert_by_key(
    tables: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` from the last table containing that key."""
    ranked = (table.withColumn("_rank", lit(-i)) for i, table in enumerate(tables))
    combined = reduce(DataFrame.unionByName, ranked)
    return first_per_key(combined, keys, ["_rank", *order_by]).drop("_rank")


def _flag_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged = left.withColumn("_side", lit(True))
    tagged = tagged.unionByName(right.withColumn("_side", lit(False)))
    return tagged.groupBy(*left.columns).agg(
        F.expr("bool_or(_side) AS _first"), F.expr("bool_or(NOT _side) AS _second")
    )
