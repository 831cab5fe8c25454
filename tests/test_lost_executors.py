"""Tests that results stay correct when executor loss drops shuffle files and cached blocks."""

import pytest

from millrace.operators.kmeans import IterationCheckpoints
from millrace.queries import clusters, series, threads
from tests.stated_results import REFERENCE_QUERIES
from tests.support import PLAN_CONFS, simulate_executor_loss, settings


@pytest.mark.parametrize(
    "query", [series.global_prefix_max, series.running_max_ratio, threads.group_threads]
)
def test_recomputed_stages_are_consistent_with_original_carry_values(awkward, query):
    with settings(awkward.spark, PLAN_CONFS["hot"]):
        result_df = awkward.run(query)
        result_df.collect()
        simulate_executor_loss(awkward.spark)
        awkward.assert_matches(result_df, REFERENCE_QUERIES[query])


def test_kmeans_recovers_from_executor_loss_after_every_iteration(awkward, monkeypatch):
    monkeypatch.setattr(
        IterationCheckpoints, "record", lambda *_: simulate_executor_loss(awkward.spark)
    )
    with settings(awkward.spark, PLAN_CONFS["hot"]):
        result_df = awkward.run(clusters.kmeans_integer)
    awkward.assert_matches(result_df, REFERENCE_QUERIES[clusters.kmeans_integer])
