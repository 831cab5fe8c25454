"""Checkpointing and materialization helpers that avoid recomputation and survive executor loss."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, expr, inline, struct

from millrace.plans.storage import make_scratch_path, get_checkpoint_dir, store


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving partitions and the row order within each."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and compute an integer SQL aggregate (0 if null) in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, expr(agg_expr).alias("figure"))
    )
    return checkpointed_df, observation.get["figure"] or 0


def stage_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Stage ``df`` as Parquet in the checkpoint directory so later reads can prune columns."""
    return store(df, make_scratch_path(df.sparkSession, name))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Wrapping the columns in a generator blocks that pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def compute_fingerprint(df: DataFrame, *options: object) -> str:
    """Return a short hash of a DataFrame's contents and job options, independent of row order.

    Saved progress is keyed by this hash, so a job never resumes from a run on different input.
    """
    checksums = df.selectExpr("xxhash64(*) AS h").selectExpr(
        "count(*)", "bit_xor(h)", "sum(h & 65535)"
    )
    return hashlib.sha256(repr((*checksums.first(), *options)).encode()).hexdigest()[
        :16
    ]
