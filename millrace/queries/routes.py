"""Pathfinding queries over text grids and the state transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.routes import route_to_end_states, search_graph, solve_terrains
from millrace.plans.storage import make_scratch_path
from millrace.sources.grids import explode_grid_cells
from millrace.sources.tables import read_table


def read_text_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terrain's traversable cells, with its start and goal."""
    return explode_grid_cells(read_table(spark, data_dir, "terrains"))


def terrain_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and write the shortest path through each terrain."""
    return solve_terrains(
        read_table(spark, data_dir, "terrains"), make_scratch_path(spark, "routes")
    )


def reachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes reachable from the lowest source node ID, with a shortest path to each."""
    return search_graph(
        read_table(spark, data_dir, "edges"), make_scratch_path(spark, "search")
    )


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path from the lowest source node ID to each sink (no outgoing edges)."""
    return route_to_end_states(
        read_table(spark, data_dir, "edges"), make_scratch_path(spark, "search")
    )
