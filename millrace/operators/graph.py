"""Breadth-first search over a table of labelled edges.

Paths are encoded as one character per move, so comparing equal-length paths lexicographically
breaks ties by the priority of their first differing move.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char,
    coalesce,
    col,
    expr,
    length,
    lit,
    transform,
)

from millrace.functions.text import split_characters, term_array, term_index
from millrace.operators.sets import difference
from millrace.plans import limits
from millrace.plans.lineage import checkpoint, compute_fingerprint
from millrace.plans.partitions import estimate_shuffle_partitions
from millrace.plans.skew import find_hot_keys
from millrace.plans.storage import commit, list_committed

# Moves in tie-breaking order, highest priority first.
MOVES = ("Left", "Right", "Up", "Down")

_FRONTIER_SCHEMA = "node bigint, path string"
_FIRST_MOVE_CODE = ord("0")

# Approximate size of a node in a broadcast hash table.
_BYTES_PER_NODE = 64

# Cached runs of visited nodes are compacted into one when they would exceed this count.
_MAX_RUNS = 16

# Spark would reshuffle a single-partition cached table for every sort-merge join.
_MIN_PARTITIONS = 2

log = logging.getLogger(__name__)


def filter_valid_edges(edges: DataFrame, moves: Sequence[str] = MOVES) -> DataFrame:
    """Return ``src, dst, step`` for allowed edges with a label in ``moves``, except self-loops."""
    if len(moves) > 256 - _FIRST_MOVE_CODE:
        raise ValueError("too many kinds of move for one character each")
    step = char(term_index("move_label", moves) + _FIRST_MOVE_CODE).alias("step")
    valid_edges = edges.filter("allowed AND dst != src").filter(
        col("move_label").isin(*moves)
    )
    return valid_edges.select("src", "dst", step)


def find_min_source(edges: DataFrame) -> int | None:
    """Return the smallest ``src`` across all edges, including invalid ones."""
    return edges.agg(F.min("src")).first()[0]


def find_sink_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with incoming but no outgoing edges as ``goal``. Invalid edges count too."""
    destinations = edges.selectExpr("dst AS goal").filter("goal IS NOT NULL")
    return difference(destinations, edges.selectExpr("src AS goal"))


def decode_path(path_col: str, moves: Sequence[str] = MOVES) -> Column:
    """Decode a path into an array of move labels, which is empty for a null path."""
    labels = term_array(moves)
    steps = split_characters(coalesce(path_col, lit("")))
    return transform(steps, lambda step: labels[F.ascii(step) - _FIRST_MOVE_CODE])


def find_reachable_nodes(
    edges: DataFrame,
    start: int | None,
    checkpoint_dir: str,
    moves: Sequence[str] = MOVES,
) -> DataFrame:
    """Return ``node, hops, moves`` for every node reachable from ``start``.

    Each level is saved in ``checkpoint_dir``. An interrupted search resumes from its last
    committed level when rerun with the same directory, edges and start node.
    """
    *_, (visited, _) = _breadth_first_search(
        filter_valid_edges(edges, moves), start, checkpoint_dir
    )
    return visited.select("node", *_path_columns(moves))


def find_shortest_paths(
    edges: DataFrame,
    start: int | None,
    goals: DataFrame,
    checkpoint_dir: str,
    moves: Sequence[str] = MOVES,
) -> DataFrame:
    """Return ``goal, hops, moves`` for each distinct ``goal``, with null hops if unreachable.

    The search stops once all goals are found. It rechecks only after visiting at least as many
    new nodes as there were goals remaining at the previous check.
    """
    goals = checkpoint(goals.selectExpr("goal AS node").distinct())
    remaining = goals.count()
    with closing(
        _breadth_first_search(filter_valid_edges(edges, moves), start, checkpoint_dir)
    ) as search:
        for visited, new_count in search:
            # Based on their compressed size, Spark would broadcast all levels for every check.
            visited = visited.hint("merge")
            remaining -= new_count
            if (
                remaining <= 0
                and (remaining := goals.join(visited, "node", "anti").count()) == 0
            ):
                break
    return goals.join(visited, "node", "left").select(
        expr("node AS goal"), *_path_columns(moves)
    )


def _path_columns(moves: Sequence[str]) -> list[Column]:
    return [length("path").alias("hops"), decode_path("path", moves).alias("moves")]


def _breadth_first_search(
    steps: DataFrame, start: int | None, checkpoint_dir: str
) -> Iterator[tuple[DataFrame, int]]:
    """After each level, yield all nodes visited so far and the number of new nodes."""
    spark = steps.sparkSession

    def read_levels(depths: range) -> DataFrame:
        return spark.read.schema(_FRONTIER_SCHEMA).parquet(
            *(f"{checkpoint_dir}/depth-{d:06d}" for d in depths)
        )

    def commit_level(level: DataFrame, depth: int) -> int:
        observation = Observation()
        commit(
            level.observe(observation, F.count("*").alias("nodes")),
            checkpoint_dir,
            f"depth-{depth:06d}",
        )
        log.info("depth %d: %d new nodes", depth, observation.get["nodes"])
        return observation.get["nodes"]

    budget = _BroadcastBudget(limits.MAX_BROADCAST_BYTES.of(steps))
    # Scale the partition count to the graph, as each partition adds task overhead at every level.
    partitions = max(estimate_shuffle_partitions(steps), _MIN_PARTITIONS)
    with (
        closing(_AdjacencyCache(steps, partitions)) as adjacency,
        closing(_VisitedNodes(read_levels, budget, partitions)) as visited,
    ):
        checkpoint_dir = (
            f"{checkpoint_dir}/search-{compute_fingerprint(adjacency.edges, start)}"
        )
        committed_count = len(list_committed(spark, checkpoint_dir))
        if committed_count:
            new_count = read_levels(range(committed_count)).count()
        else:
            start_df = spark.sql("SELECT bigint(?) AS node, '' AS path", [start])
            committed_count, new_count = 1, commit_level(
                start_df.filter("node IS NOT NULL"), 0
            )

        for depth in count(committed_count):
            yield read_levels(range(depth)), new_count
            if not new_count:
                return
            visited.extend(depth, new_count)
            frontier = read_levels(range(depth - 1, depth))
            neighbours = adjacency.follow(
                budget.mark(frontier, new_count * (_BYTES_PER_NODE + depth))
            )
            best_paths = neighbours.groupBy("node").agg(F.min("path").alias("path"))
            new_count = commit_level(visited.remove_from(best_paths), depth)


class _BroadcastBudget:
    """Limits the total bytes a search broadcasts through the driver across all levels."""

    def __init__(self, size: int) -> None:
        self._left = size

    def mark(self, nodes: DataFrame, size: int) -> DataFrame:
        """Hint a broadcast join if ``size`` bytes of budget remain, otherwise a sort-merge join."""
        if size > self._left:
            return nodes.hint("merge")
        self._left -= size
        return broadcast(nodes)


class _VisitedNodes:
    """Tracks the nodes of committed levels so that later levels do not reshuffle them.

    Recent levels are reread from storage while they fit within the broadcast limit. They are then
    cached as a run, partitioned and sorted by node, which can be recomputed from the committed
    levels after executor loss.
    """

    def __init__(
        self,
        read_levels: Callable[[range], DataFrame],
        budget: _BroadcastBudget,
        partitions: int,
    ) -> None:
        self._levels = read_levels
        self._allowance = budget
        self._partitions = partitions
        self._runs: list[DataFrame] = []
        self._recent: list[DataFrame] = []
        self._first_recent = self._recent_nodes = 0

    def extend(self, depth: int, new_count: int) -> None:
        """Add the levels before ``depth``, which contribute ``new_count`` new nodes."""
        self._recent_nodes += new_count
        recent = self._levels(range(self._first_recent, depth)).select("node")
        size = self._recent_nodes * _BYTES_PER_NODE
        if size <= limits.MAX_BROADCAST_BYTES.of(recent):
            self._recent = [self._allowance.mark(recent, size)]
            return
        if len(self._runs) == _MAX_RUNS:
            self.close()
            recent = self._levels(range(depth)).select("node")
        run = recent.repartition(self._partitions, "node")
        self._runs.append(run.sortWithinPartitions("node").persist())
        # Spark only knows a cached table's partitioning once it has been materialized.
        self._runs[-1].count()
        self._recent, self._first_recent, self._recent_nodes = [], depth, 0

    def remove_from(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose ``node`` has not been visited."""
        for nodes in self._recent:
            candidates = candidates.join(nodes, "node", "anti")
        if self._runs:
            candidates = candidates.repartition(self._partitions, "node")
        for run in self._runs:
            # Avoid an anti join: Spark would push it below the repartition and reshuffle the run.
            seen = run.withColumn("seen", lit(True)).hint("merge")
            candidates = (
                candidates.join(seen, "node", "left")
                .filter("seen IS NULL")
                .drop("seen")
            )
        return candidates

    def close(self) -> None:
        while self._runs:
            self._runs.pop().unpersist()


class _AdjacencyCache:
    """Caches edges to avoid shuffling them at every level.

    Edges are partitioned and sorted by source once. To avoid skew, edges from hubs (hot keys) stay
    spread across partitions and are joined separately to the hubs in the frontier.
    """

    def __init__(self, steps: DataFrame, partitions: int) -> None:
        steps = steps.withColumnRenamed("src", "node")
        self._hubs = find_hot_keys(steps, ["node"])
        regular_edges, hub_edges = (
            self._hubs.split(steps) if self._hubs else (steps, None)
        )
        partitioned_edges = regular_edges.repartition(partitions, "node")
        self._ordinary = partitioned_edges.sortWithinPartitions("node").persist()
        self._of_hubs = hub_edges.persist() if self._hubs else None

    @property
    def edges(self) -> DataFrame:
        """All edges, read from the cache."""
        return (
            self._ordinary.unionByName(self._of_hubs) if self._hubs else self._ordinary
        )

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Expand the frontier by one hop, returning ``node, path`` for each outgoing edge."""
        out_edges = self._ordinary.join(frontier, "node")
        if self._hubs:
            _, hubs = self._hubs.split(frontier)
            hubs = broadcast(hubs) if self._hubs.few else hubs
            out_edges = out_edges.unionByName(self._of_hubs.join(hubs, "node"))
        return out_edges.selectExpr("dst AS node", "concat(path, step) AS path")

    def close(self) -> None:
        self._ordinary.unpersist()
        if self._hubs:
            self._of_hubs.unpersist()
