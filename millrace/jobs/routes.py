"""Shortest-path jobs for terrains and graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.errors import InputError
from millrace.operators.graph import (
    find_sink_nodes,
    find_reachable_nodes,
    find_shortest_paths,
    find_min_source,
)
from millrace.operators.routes import HAS_START_AND_GOAL, find_terrain_routes
from millrace.plans.storage import store


def solve_terrains(
    terrains: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Write each terrain's shortest route. Strict mode fails on a missing start or goal."""
    if strict:
        for row in terrains.filter(f"({HAS_START_AND_GOAL}) IS NOT TRUE").take(1):
            raise InputError(f"terrain {row.terrain_id} lacks a start or a goal")
    return store(find_terrain_routes(terrains), f"{output}/routes")


def search_graph(
    edges: DataFrame, output: str, *, start: int | None = None
) -> DataFrame:
    """Write a shortest path to each node reachable from ``start`` (default: lowest source id)."""
    start = find_min_source(edges) if start is None else start
    return store(
        find_reachable_nodes(edges, start, f"{output}/depths"), f"{output}/paths"
    )


def route_to_end_states(
    edges: DataFrame, output: str, *, start: int | None = None
) -> DataFrame:
    """Write a shortest path to each sink node from ``start`` (default: lowest source id)."""
    start = find_min_source(edges) if start is None else start
    paths = find_shortest_paths(
        edges, start, find_sink_nodes(edges), f"{output}/depths"
    )
    return store(paths, f"{output}/paths")
