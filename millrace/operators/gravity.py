"""N-body gravitational accelerations per snapshot, using a Barnes-Hut-style tree code.

Bodies are indexed along a Z-order curve, and each run of 16, 256, ... bodies forms a node, so the
tree stays balanced however they cluster. Small groups of neighbours traverse it together, with one
join per level: a node far from the whole group is treated as a point mass, and any other is opened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    sort_array,
)

from millrace.operators.ordering import prefix_scan
from millrace.operators.spatial import EscapeCriteria, with_grid_cells
from millrace.plans.batches import map_rows
from millrace.plans.partitions import spread
from millrace.plans.workspace import Workspace

_LEVEL_BITS = 4
_GROUP_SIZE = 256
_NODES_PER_STEP = 256

_GROUP_KEYS = ["snapshot_id", "group_no"]
_TRAVERSAL_SCHEMA = (
    "snapshot_id bigint, group_no bigint, ids array<bigint>, xs array<double>, ys array<double>, "
    "xaccel array<double>, yaccel array<double>, opened array<bigint>"
)


@dataclass(frozen=True)
class GravityConfig:
    """Parameters of the force law ``constant * m / d**2``, applied where ``d > min_distance``.

    A node is treated as a point mass if its radius is at most ``opening`` times its distance. The
    error is then within about ``3 * opening**2`` of the summed acceleration magnitudes.
    """

    constant: float = EscapeCriteria.gravity
    min_distance: float = 1.0
    opening: float = 0.12


def compute_accelerations(
    bodies: DataFrame, workspace: Workspace, config: GravityConfig = GravityConfig()
) -> DataFrame:
    """Return ``body_id, xaccel, yaccel`` per body, readable while ``workspace`` is open."""
    # Parsing binary digits as base 4 spaces the bits out, so x and y interleave into a Z-order key.
    z_order_sql = "bigint(conv(bin(cell_x), 4, 10)) + 2 * bigint(conv(bin(cell_y), 4, 10)) AS curve"
    grid_df = with_grid_cells(bodies, 1 << 30)
    grid_df = grid_df.selectExpr(
        "snapshot_id", "body_id", "mass", "x", "y", z_order_sql
    )
    indexed_bodies = prefix_scan(
        grid_df, ["curve", "body_id"], ["snapshot_id"], "place", sized_by=bodies
    )
    indexed_bodies, metrics = workspace.save_and_measure(
        indexed_bodies, last="max(place)"
    )
    num_levels = max(1, -(-metrics["last"].bit_length() // _LEVEL_BITS))
    tree = workspace.save(_aggregate_child_nodes(indexed_bodies, num_levels), "level")

    traversal = _init_traversal_groups(indexed_bodies)
    for level in reversed(range(num_levels)):
        parents = traversal.select(*_GROUP_KEYS, explode("opened").alias("parent"))
        children = parents.join(
            tree.filter(col("level") == level), ["snapshot_id", "parent"]
        )
        nodes = flatten(sort_array(collect_list("children"))).alias("nodes")
        level_df = spread(traversal, *_GROUP_KEYS).join(
            children.groupBy(*_GROUP_KEYS).agg(nodes), _GROUP_KEYS, "left"
        )
        level_df = level_df.drop("opened").withColumn(
            "nodes", coalesce("nodes", array())
        )
        traversal = workspace.save(
            map_rows(
                level_df, lambda rows: _traverse_level(config, rows), _TRAVERSAL_SCHEMA
            )
        )
    return traversal.selectExpr(
        "inline(arrays_zip(ids, xaccel, yaccel)) AS (body_id, xaccel, yaccel)"
    )


def _aggregate_child_nodes(indexed_bodies: DataFrame, num_levels: int) -> DataFrame:
    """Pack the ID, mass, centre and radius of each positive-mass child into one array per parent."""
    # Clamp away rounding error so that coincident bodies produce a node of radius 0.
    x, y = (
        f"least(greatest(sum(mass * {axis}) / sum(mass), min({axis})), max({axis}))"
        for axis in "xy"
    )
    radius = f"hypot(greatest({x} - min(x), max(x) - {x}), greatest({y} - min(y), max(y) - {y}))"
    return (
        indexed_bodies.filter("mass > 0")
        .selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
        .groupBy(
            "snapshot_id", "level", expr(f"place >> ({_LEVEL_BITS} * level) AS node")
        )
        .agg(expr(f"array(sum(mass), {x}, {y}, {radius}) AS figures"))
        .groupBy("snapshot_id", "level", expr(f"node >> {_LEVEL_BITS} AS parent"))
        .agg(
            expr(
                "sort_array(collect_list(array_prepend(figures, double(node)))) AS children"
            )
        )
        .withColumn("children", flatten("children"))
    )


def _init_traversal_groups(indexed_bodies: DataFrame) -> DataFrame:
    """Build the initial traversal state for each group of neighbours, with only the root opened."""
    groups = indexed_bodies.groupBy(
        "snapshot_id", expr(f"place DIV {_GROUP_SIZE} AS group_no")
    )
    return groups.agg(
        expr("collect_list(struct(body_id, x, y)) AS members")
    ).selectExpr(
        *_GROUP_KEYS,
        "members.body_id AS ids",
        "members.x AS xs",
        "members.y AS ys",
        "array(0D) AS xaccel",
        "array(0D) AS yaccel",
        "array(0L) AS opened",
    )


def _traverse_level(config: GravityConfig, groups: Iterable[tuple]) -> Iterator[tuple]:
    for *group, xs, ys, xaccel, yaccel, nodes in groups:
        nodes = nodes.reshape(-1, 5)
        opened = [np.empty(0)]
        for start in range(0, len(nodes), _NODES_PER_STEP):
            node_id, mass, x, y, radius = nodes[start : start + _NODES_PER_STEP].T
            dx, dy = x - xs[:, None], y - ys[:, None]
            distance = np.sqrt(dx * dx + dy * dy)
            is_far = distance - radius > config.min_distance
            is_far &= radius <= config.opening * distance
            is_resolved = (is_far | (distance + radius <= config.min_distance)).all(
                axis=0
            )
            inv_distance = 1 / np.where(is_far & is_resolved, distance, np.inf)
            scale = config.constant * mass * inv_distance * inv_distance * inv_distance
            xaccel, yaccel = xaccel + (scale * dx).sum(axis=1), yaccel + (
                scale * dy
            ).sum(axis=1)
            opened.append(node_id[~is_resolved])
        accelerations = (accel + np.zeros(len(xs)) for accel in (xaccel, yaccel))
        yield *group, xs, ys, *accelerations, np.concatenate(opened).astype(np.int64)
