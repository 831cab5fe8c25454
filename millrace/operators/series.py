"""Prefix scans over ordered series: line of sight and bracket nesting depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from millrace.functions.columns import ColumnOrName
from millrace.functions.text import bracket_depths
from millrace.operators.ordering import (
    prefix_max,
    running_max,
    running_min,
    running_sum,
    prefix_scan,
)
from millrace.plans.lineage import checkpoint


def compute_line_of_sight(
    points: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Add ``pos`` and ``max_ratio``, the running maximum of ``value_col / pos`` (0 at pos 0)."""
    slope = when(expr("pos > 0"), col(value_col) / col("pos")).otherwise(0.0)
    if not by:
        return prefix_max(points, order_by, "pos", "max_ratio", slope, copies="keep")
    return prefix_scan(
        points, order_by, by, "pos", {"max_ratio": running_max(slope)}, copies="keep"
    )


def compute_nesting_per_text(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its bracket ``final_depth``, ``min_depth`` and a ``balanced`` flag."""
    depths = texts.withColumn("text", bracket_depths("text"))
    return depths.selectExpr(
        "* EXCEPT (text)",
        "text.*",
        "text.final_depth = 0 AND text.min_depth = 0 AS balanced",
    )


def compute_nesting_across_texts(
    texts: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute running ``depth_after, min_depth, balanced_so_far`` as if texts were concatenated.

    ``order_by`` must be a unique sort key. Each text is first reduced to its final and minimum
    depth, so only those two values go through the sort.
    """
    depths = compute_nesting_per_text(texts).selectExpr(
        *by, *order_by, "final_depth AS rise", "min_depth AS dip"
    )
    running_aggs = {
        "depth_after": running_sum("rise"),
        "min_depth": running_min(expr("depth_after - rise + dip")),
    }
    return prefix_scan(
        checkpoint(depths), order_by, by, running=running_aggs
    ).selectExpr(
        *by,
        *order_by,
        *running_aggs,
        "depth_after = 0 AND min_depth = 0 AS balanced_so_far",
    )
