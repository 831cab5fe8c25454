"""Bounding boxes, grids, quadtree rollups and outlier detection for snapshots of weighted points.

Snapshot statistics are computed with partial aggregation and joined back to the points, so no
single task has to hold a whole snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, when

from millrace.functions.numbers import is_finite
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import join_lookup
from millrace.sources.quarantine import build_error_columns

MEASURE_COLUMNS = ("mass", "x", "y", "xspeed", "yspeed")
GRID_SIDE = 8


@dataclass(frozen=True)
class EscapeCriteria:
    """Distance and outward speed thresholds above which a body in a border cell is escaping.

    ``distance`` is a multiple of the snapshot size and ``speed`` a multiple of escape velocity.
    """

    distance: float = 0.5
    speed: float = 2.0
    gravity: float = 100.0


def validate_bodies(bodies: DataFrame) -> DataFrame:
    """Add ``problem`` and ``raw`` error columns, flagging non-finite values and negative mass."""
    all_finite = reduce(and_, map(is_finite, MEASURE_COLUMNS))
    error = when(all_finite, F.expr("if(mass < 0, 'negative mass', NULL)")).otherwise(
        "not finite"
    )
    return bodies.select(
        "*", *build_error_columns(error, to_json(struct(*MEASURE_COLUMNS)))
    )


def summarize_snapshots(bodies: DataFrame) -> DataFrame:
    """Compute each snapshot's count, bounding box, size, centre, total mass and centre of mass."""
    agg_exprs = (
        "count(*) AS n_bodies",
        "min(x) AS min_x",
        "max(x) AS max_x",
        "min(y) AS min_y",
        "max(y) AS max_y",
        "max(x) - min(x) AS width",
        "max(y) - min(y) AS height",
        "sum(mass) AS total_mass",
        "try_divide(sum(mass * x), sum(mass)) AS mass_x",
        "try_divide(sum(mass * y), sum(mass)) AS mass_y",
    )
    return (
        bodies.groupBy("snapshot_id")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            "greatest(width, height) AS size",
            "min_x + width / 2 AS centre_x",
            "min_y + height / 2 AS centre_y",
        )
    )


def aggregate_grid_cells(bodies: DataFrame, grid_side: int = GRID_SIDE) -> DataFrame:
    """Compute ``n_bodies`` and ``mass`` per snapshot and grid cell, including empty cells."""
    occupied_cells = (
        with_grid_cells(bodies, grid_side)
        .groupBy("snapshot_id", "cell_x", "cell_y")
        .agg(F.expr("count(*) AS n_bodies"), F.expr("sum(mass) AS mass"))
    )
    all_cells = _explode_grid_cells(bodies.select("snapshot_id").distinct(), grid_side)
    return all_cells.join(occupied_cells, all_cells.columns, "left").fillna(
        0, ["n_bodies", "mass"]
    )


def rollup_quadtree(
    bodies: DataFrame, full_depth: int = 3, max_depth: int = 8
) -> DataFrame:
    """Compute the body count, mass and centre of mass for each cell of each snapshot's quadtree.

    The tree is complete down to ``full_depth``. From there to ``max_depth``, a cell is subdivided
    only if it contains more than one body. Cells with zero mass report their geometric centre.
    """
    if not 0 <= full_depth <= max_depth <= 30:
        raise ValueError("depths must satisfy 0 <= full_depth <= max_depth <= 30")
    snapshot_cols = ["snapshot_id", "min_x", "min_y", "size"]
    measures = {
        "n": "1L",
        "mass": "mass",
        "moment_x": "mass * x",
        "moment_y": "mass * y",
    }
    leaves = with_grid_cells(bodies, 1 << max_depth).groupBy(
        *snapshot_cols, "cell_x", "cell_y"
    )
    leaves = leaves.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    )
    leaves = checkpoint(leaves)
    # Add a placeholder leaf under every cell at full_depth so that empty cells are emitted too.
    step = 1 << (max_depth - full_depth)
    placeholders = _explode_grid_cells(
        leaves.select(*snapshot_cols).distinct(), 1 << max_depth, step
    )

    # Aggregate all four quadrants into their parent's row, so one filter decides whether to emit
    # them, including the empty ones. The root is treated as the first quadrant of a virtual parent.
    quadrants = (
        leaves.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .withColumn("cell_x", F.expr(f"shiftright(cell_x, {max_depth} - depth)"))
        .withColumn("cell_y", F.expr(f"shiftright(cell_y, {max_depth} - depth)"))
    )

    def build_child_sql(dx: int, dy: int) -> str:
        predicate = f"cell_x % 2 = {dx} AND cell_y % 2 = {dy}"
        agg_exprs = (
            f"coalesce(sum({name}) FILTER (WHERE {predicate}), 0) AS {name}"
            for name in measures
        )
        return f"struct({dx} AS right, {dy} AS down, {', '.join(agg_exprs)})"

    children_sql = ", ".join(build_child_sql(dx, dy) for dx in (0, 1) for dy in (0, 1))
    parent_keys = (F.expr("cell_x & -2 AS first_x"), F.expr("cell_y & -2 AS first_y"))
    return (
        quadrants.groupBy(*snapshot_cols, "depth", *parent_keys)
        .agg(
            F.expr("sum(n) AS in_parent"), F.expr(f"array({children_sql}) AS children")
        )
        .filter(f"depth <= {full_depth} OR in_parent > 1")
        .selectExpr("*", "inline(children)")
        .selectExpr("*", "first_x + right AS cell_x", "first_y + down AS cell_y")
        .filter("depth > 0 OR cell_x + cell_y = 0")
        .selectExpr(
            "snapshot_id",
            "depth",
            "cell_x",
            "cell_y",
            "n AS n_bodies",
            "mass",
            *(
                f"""if(mass > 0, moment_{axis} / mass,
                       min_{axis} + (cell_{axis} + 0.5D) * (size / pow(2, depth))) AS mass_{axis}"""
                for axis in "xy"
            ),
        )
    )


def flag_outliers(
    bodies: DataFrame,
    grid_side: int = GRID_SIDE,
    criteria: EscapeCriteria = EscapeCriteria(),
) -> DataFrame:
    """Add each body's grid cell and an ``outlier`` flag, set if it meets the escape criteria."""
    enriched = with_grid_cells(bodies, grid_side, "total_mass", "mass_x", "mass_y")
    offsets = enriched.selectExpr("*", "x - mass_x AS dx", "y - mass_y AS dy")
    outlier_sql = f"""
        CASE WHEN (cell_x IN (0, {grid_side - 1}) OR cell_y IN (0, {grid_side - 1}))
                  AND size > 0 AND d > 0 AND d > {criteria.distance}D * size
             THEN dx / d * xspeed + dy / d * yspeed
                  > {criteria.speed}D * sqrt({2 * criteria.gravity}D * total_mass / d)
             ELSE false END AS outlier
    """
    distances = offsets.selectExpr("*", "sqrt(dx * dx + dy * dy) AS d")
    return distances.selectExpr(*bodies.columns, "cell_x", "cell_y", outlier_sql)


def with_grid_cells(bodies: DataFrame, grid_side: int, *summary_cols: str) -> DataFrame:
    """Add each body's grid cell and its snapshot's ``min_x, min_y, size`` and ``summary_cols``."""
    if grid_side < 1:
        raise ValueError("a grid has at least one cell per side")
    summaries = summarize_snapshots(bodies).select(
        "snapshot_id", "min_x", "min_y", "size", *summary_cols
    )
    enriched = join_lookup(bodies, summaries, ["snapshot_id"])
    for axis in "xy":
        cell_sql = f"int(least(floor({grid_side} * ({axis} - min_{axis}) / size), {grid_side - 1}))"
        enriched = enriched.selectExpr(
            "*", f"if(size = 0, 0, {cell_sql}) AS cell_{axis}"
        )
    return enriched


def _explode_grid_cells(
    snapshots: DataFrame, grid_side: int, step: int = 1
) -> DataFrame:
    axis_sql = f"explode(sequence(0, {grid_side - 1}, {step}))"
    return snapshots.selectExpr("*", f"{axis_sql} AS cell_x").selectExpr(
        "*", f"{axis_sql} AS cell_y"
    )
