"""Salt skewed join keys to spread their rows across tasks, based on exact key counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from millrace.plans.partitions import SHUFFLE_PARTITIONS_KEY

_QUOTAS_PER_PARTITION = 4


class JoinSalter:
    """Adds a ``salt`` column to both sides of a join on ``join_keys``.

    ``key_counts`` has one row per key, and its ``count_col`` sums to ``total``. A key gets one salt
    for every quarter of an average shuffle partition that it would fill, or one if it is not listed.
    Fewer than four keys per partition therefore have multiple salts, regardless of table size, and
    only those hot keys are broadcast.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        join_keys: Sequence[str],
        count_col: str,
        total: int,
    ) -> None:
        num_partitions = int(key_counts.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        rows_per_salt = 1 + total // (num_partitions * _QUOTAS_PER_PARTITION)
        num_salts = ceil(col(count_col) / rows_per_salt).cast("int").alias("salts")
        self._keys = list(join_keys)
        self._crowded = broadcast(
            key_counts.filter(col(count_col) > rows_per_salt).select(
                *join_keys, num_salts
            )
        )

    def deal(self, skewed_df: DataFrame, *hash_cols: str) -> DataFrame:
        """Salt the skewed side by hashing ``hash_cols``, which should distinguish a key's rows."""
        return self._with_salt(skewed_df, pmod(F.hash(*hash_cols), _salt_count()))

    def copy(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row of the other side once per salt of its key."""
        return self._with_salt(other_df, explode(sequence(lit(0), _salt_count() - 1)))

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, *hash_cols: str
    ) -> DataFrame:
        """Inner join ``skewed_df``, whose keys were counted, with ``other_df`` on the salted keys."""
        return (
            self.deal(skewed_df, *hash_cols)
            .join(self.copy(other_df), [*self._keys, "salt"])
            .drop("salt")
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._crowded, self._keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )


def _salt_count() -> Column:
    return coalesce("salts", lit(1))
