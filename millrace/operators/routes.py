"""Shortest-path search over many terrain grids.

Each terrain is a single row and its path can be thousands of moves long, so the search runs
map-side: a join per move would cost far more than the search itself. All terrains in a batch form
one graph, which is traversed with a vectorized breadth-first search (BFS).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    expr,
    length,
    lit,
    nullifzero,
    when,
)

from millrace.operators.graph import decode_path
from millrace.plans.batches import extract_code_points, split_into_chunks
from millrace.sources.grids import GAP, GOAL, START

HAS_START_AND_GOAL = f"contains(layout, '{START}') AND contains(layout, '{GOAL}')"


def find_terrain_routes(terrains: DataFrame) -> DataFrame:
    """Find the shortest path from each terrain's first start cell to its first goal cell.

    Returns ``terrain_id, status, hops, moves``. The status is ``invalid`` if the start or goal is
    missing, and otherwise ``unreachable`` or ``solved``.
    """

    @arrow_udf("array<tinyint>")
    def find_paths(layouts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_find_shortest_paths(layouts[span]) for span in split_into_chunks(layouts)]
        )

    is_valid = expr(HAS_START_AND_GOAL)
    move_codes = find_paths(when(is_valid, concat("layout", lit("\n"))))
    path = array_join(move_codes.cast("array<string>"), "")
    hops = nullifzero(length("path"))
    status = (
        when(hops.isNotNull(), "solved")
        .when(is_valid, "unreachable")
        .otherwise("invalid")
    )
    return terrains.withColumn("path", path).select(
        "terrain_id",
        status.alias("status"),
        hops.alias("hops"),
        decode_path("path").alias("moves"),
    )


def _find_shortest_paths(layouts: pa.Array) -> pa.Array:
    """Run BFS from the goals, then trace the path from each start and return its move codes."""
    row_ids, code_points = extract_code_points(layouts)
    neighbours = _find_neighbours(row_ids, code_points)
    starts, goals = (
        positions[np.unique(row_ids[positions], return_index=True)[1]]
        for positions in (
            np.flatnonzero(code_points == ord(marker)) for marker in (START, GOAL)
        )
    )
    # A trailing sentinel represents all impassable cells and is marked as already visited.
    distance = np.append(np.full(len(code_points), -1), len(code_points))
    frontier, depth = goals, 0
    while len(frontier):
        distance[frontier] = depth
        adjacent = neighbours[:, frontier]
        frontier = pc.unique(adjacent[distance[adjacent] < 0]).to_numpy()
        depth = depth + 1

    current = starts[distance[starts] > 0]
    end_offsets = np.cumsum(
        np.bincount(row_ids[current], distance[current], len(layouts))
    ).astype(np.int32)
    moves = np.empty(end_offsets[-1], np.int8)
    while len(current):
        move = (distance[neighbours[:, current]] == distance[current] - 1).argmax(
            axis=0
        )
        moves[end_offsets[row_ids[current]] - distance[current]] = move
        current = neighbours[move, current]
        current = current[distance[current] > 0]
    return pa.ListArray.from_arrays(np.append(np.int32(0), end_offsets), moves)


def _find_neighbours(row_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return each cell's left, right, up and down neighbour indices, or -1 where impassable."""
    cells = np.arange(len(code_points))
    is_newline = code_points == ord("\n")
    line = np.cumsum(is_newline) - is_newline
    line_starts = np.append(0, np.flatnonzero(is_newline) + 1)
    column = cells - line_starts[line]
    is_passable = ~is_newline & (code_points != ord(GAP))
    neighbours = []
    for dy, dx in (0, -1), (0, 1), (-1, 0), (1, 0):
        target = (line_starts[line + dy] + column + dx) % max(1, len(code_points))
        is_valid = (
            is_passable[target]
            & (line[target] == line + dy)
            & (row_ids[target] == row_ids)
        )
        neighbours.append(np.where(is_valid, target, -1))
    return np.stack(neighbours)
