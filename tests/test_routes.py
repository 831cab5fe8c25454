"""Tests for shortest-path search on terrains and graphs."""

from pathlib import Path

import pytest

from millrace.errors import InputError
from millrace.jobs.routes import solve_terrains
from millrace.operators import graph
from millrace.operators.routes import find_terrain_routes
from millrace.plans import limits
from millrace.plans.partitions import SHUFFLE_PARTITIONS_KEY
from millrace.queries import routes
from tests import brute_force
from tests.support import (
    PLAN_CONFS,
    assert_same_rows,
    simulate_executor_loss,
    settings,
    table,
)


def make_chain_edges(spark, length, move="Up"):
    return table(spark, "edges", [(n, n + 1, move, True) for n in range(length)])


def test_terrain_routes_match_brute_force(tables):
    solutions = [
        (key, *brute_force.find_shortest_route(layout))
        for key, layout in tables.sql("FROM terrains")
    ]
    expected = [
        (key, status, len(moves) or None, moves) for key, status, moves in solutions
    ]
    assert_same_rows(tables.run(routes.terrain_routes_job).collect(), expected)


def test_finds_long_winding_route(spark):
    turns = ["o" * 80, "-" * 79 + "o", "o" * 80, "o"] * 20
    layout = "\n".join(["S", *turns, "T"])
    (route,) = find_terrain_routes(table(spark, "terrains", [(1, layout)])).collect()
    assert route.hops == len(route.moves) == 20 * 162 + 1


def test_strict_mode_rejects_terrain_without_goal(spark, output):
    with pytest.raises(InputError, match="terrain 2"):
        solve_terrains(
            table(spark, "terrains", [(1, "ST"), (2, "So")]), output, strict=True
        )


def test_shortest_route_ties_are_broken_by_first_move(spark):
    (route,) = find_terrain_routes(
        table(spark, "terrains", [(1, "oSo\no-o\noTo")])
    ).collect()
    assert route.moves == ["Left", "Down", "Down", "Right"]


def test_search_stops_early_once_all_goals_are_found(spark, output):
    goals_df = table(spark, "goal bigint", [(0,), (2,), (2,)])
    paths_df = graph.find_shortest_paths(
        make_chain_edges(spark, 500), 0, goals_df, output
    )
    assert sorted(paths_df.collect()) == [(0, 0, []), (2, 2, ["Up", "Up"])]
    assert len(list(Path(output).glob("search-*/depth-*"))) <= 3


def test_interrupted_search_resumes_from_last_committed_depth(
    spark, output, monkeypatch
):
    original_commit = graph.commit
    commit_attempts = []

    def interrupt_third_commit(df, directory, name):
        commit_attempts.append(name)
        if len(commit_attempts) == 3:
            df.write.parquet(f"{directory}/{name}")
            raise KeyboardInterrupt
        original_commit(df, directory, name)

    monkeypatch.setattr(graph, "commit", interrupt_third_commit)
    with pytest.raises(KeyboardInterrupt):
        graph.find_reachable_nodes(make_chain_edges(spark, 9), 0, output)
    resumed_df = graph.find_reachable_nodes(make_chain_edges(spark, 9), 0, output)

    assert sorted(resumed_df.collect()) == [(n, n, ["Up"] * n) for n in range(10)]
    assert (
        commit_attempts[2] == commit_attempts[3]
        and len(set(commit_attempts)) == len(commit_attempts) - 1
    )
    assert_same_rows(
        graph.find_reachable_nodes(make_chain_edges(spark, 9), 0, output).collect(),
        resumed_df.collect(),
    )


def test_checkpoints_from_another_graph_are_not_reused(spark, output):
    for move in "Up", "Down":
        reachable_df = graph.find_reachable_nodes(
            make_chain_edges(spark, 1, move), 0, output
        )
        assert sorted(reachable_df.collect()) == [(0, 0, []), (1, 1, [move])]


def find_shuffles(plan):
    """Count the shuffles in a physical plan, excluding those inside cached relations."""
    children = plan.children()
    child_shuffles = sum(
        find_shuffles(children.apply(i)) for i in range(children.size())
    )
    return child_shuffles + (plan.nodeName() == "Exchange")


def test_visited_nodes_are_not_reshuffled_and_survive_executor_loss(
    spark, output, monkeypatch
):
    original_commit, shuffle_counts = graph.commit, []

    def count_and_commit(df, directory, name):
        if name != "depth-000000":
            shuffle_counts.append(
                find_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())
            )
        if name == "depth-000006":
            simulate_executor_loss(spark)
        original_commit(df, directory, name)

    monkeypatch.setattr(graph, "commit", count_and_commit)
    monkeypatch.setattr(graph, "_MAX_RUNS", 3)
    # Add back edges from each node to all earlier nodes.
    back_edges = [(n, m, "Down", True) for n in range(6) for m in range(n)]
    edges_df = make_chain_edges(spark, 5).union(table(spark, "edges", back_edges))
    no_broadcast_conf = {
        name: value for name, value in PLAN_CONFS["huge"].items() if "roadcast" in name
    }
    with settings(spark, no_broadcast_conf):
        actual = graph.find_reachable_nodes(edges_df, 0, output).collect()
    assert sorted(actual) == [(n, n, ["Up"] * n) for n in range(6)]
    assert (
        len(shuffle_counts) == 6
        and len(set(shuffle_counts)) == 1
        and shuffle_counts[0] <= 3
    )


def count_broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_goal_search_and_checks_respect_broadcast_limit(spark, output, monkeypatch):
    goals_df = table(spark, "goal bigint", [(2,), (99,), (None,)])
    original_commit = graph.commit
    original_count = type(goals_df).count
    broadcast_counts = []

    def track_broadcasts(action):
        return lambda df, *args: broadcast_counts.append(
            count_broadcasts(df)
        ) or action(df, *args)

    monkeypatch.setattr(graph, "commit", track_broadcasts(original_commit))
    monkeypatch.setattr(type(goals_df), "count", track_broadcasts(original_count))
    with settings(spark, {limits.MAX_BROADCAST_BYTES.setting: 0}):
        paths_df = graph.find_shortest_paths(
            make_chain_edges(spark, 3), 0, goals_df, output
        )
        assert (
            broadcast_counts
            and not any(broadcast_counts)
            and not count_broadcasts(paths_df)
        )
    assert_same_rows(
        paths_df.collect(), [(2, 2, ["Up", "Up"]), (99, None, []), (None, None, [])]
    )


def test_broadcast_count_does_not_grow_with_search_depth(spark, output, monkeypatch):
    original_commit = graph.commit
    broadcast_counts = []

    def count_and_commit(df, directory, name):
        broadcast_counts[-1] += count_broadcasts(df)
        original_commit(df, directory, name)

    monkeypatch.setattr(graph, "commit", count_and_commit)
    for length in 2, 5:
        broadcast_counts.append(0)
        with settings(spark, {limits.MAX_BROADCAST_BYTES.setting: 200}):
            actual = graph.find_reachable_nodes(
                make_chain_edges(spark, length), 0, output
            ).collect()
        assert sorted(actual) == [(n, n, ["Up"] * n) for n in range(length + 1)]
    assert broadcast_counts[0] == broadcast_counts[1] > 0


def count_completed_tasks(spark, tag):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def test_search_task_count_does_not_grow_with_shuffle_partitions(spark, output):
    task_counts = []
    no_broadcast_conf = {limits.MAX_BROADCAST_BYTES.setting: 0}
    for num_partitions in 20, 100:
        tag = f"search-{num_partitions}"
        spark.sparkContext.addJobTag(tag)
        try:
            with settings(
                spark, {**no_broadcast_conf, SHUFFLE_PARTITIONS_KEY: num_partitions}
            ):
                reachable_df = graph.find_reachable_nodes(
                    make_chain_edges(spark, 2), 0, f"{output}/{tag}"
                )
        finally:
            spark.sparkContext.removeJobTag(tag)
        task_counts.append(count_completed_tasks(spark, tag))
        assert sorted(reachable_df.collect()) == [(n, n, ["Up"] * n) for n in range(3)]
    assert task_counts[0] == task_counts[1] > 0
