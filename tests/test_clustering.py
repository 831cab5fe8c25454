"""Tests for k-means clustering of questions and embeddings."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.errors import InputError
from millrace.jobs import thread_clusters
from millrace.operators import kmeans, lloyd
from millrace.operators.lloyd import StoppingCriteria
from millrace.operators.question_clusters import QuestionModel, init_random_centres
from millrace.operators.threads import (
    extract_question_features,
    select_scored_questions,
)
from millrace.queries import clusters
from millrace.queries.threads_sql import SCORED_QUESTIONS_CTE
from millrace.sinks.report import HEADING
from tests import brute_force
from tests.support import assert_same_rows, table

BINS_SCHEMA = "vector array<bigint>, weight bigint"


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([0.0, 0.1, 7e5, 2e9]))
def test_nearest_centres_match_brute_force_including_ties(seed, dimensions, offset):
    rng = np.random.default_rng(seed)
    points, centres = (
        rng.integers(0, 4, (n, dimensions)) / 3 + offset for n in (40, 9)
    )
    assert list(
        zip(*lloyd.find_nearest_centres(points, centres))
    ) == brute_force.nearest(points, centres)


def test_integer_means_truncate_toward_zero_and_empty_clusters_keep_centres(
    spark, any_plan
):
    bins_df = table(spark, BINS_SCHEMA, [([0, -3], 1), ([1, -4], 1)])
    model = kmeans.fit_histogram(
        bins_df, np.array([[0, 0], [90, 90]]), StoppingCriteria(max_iterations=1)
    )
    assert model.centres.tolist() == [[0, -3], [90, 90]]
    assert model.tally.sizes.tolist() == [2, 0]


def test_integer_means_are_exact_beyond_double_precision(spark, any_plan):
    bins_df = table(spark, BINS_SCHEMA, [([700_000], 10**12), ([699_999], 1)])
    model = kmeans.fit_histogram(
        bins_df, np.array([[0]]), StoppingCriteria(max_iterations=1)
    )
    assert model.centres.tolist() == [[699_999]]


def test_non_finite_points_raise_instead_of_looping_forever(spark):
    points_df = table(spark, "vector array<double>", [([1.0],), ([math.nan],)])
    with pytest.raises(ValueError, match="not finite"):
        kmeans.fit(points_df, np.zeros((2, 1)), StoppingCriteria(shift_below=0.1))


def test_interrupted_fit_resumes_from_last_complete_checkpoint(
    spark, output, any_plan, monkeypatch
):
    bins_df = table(spark, BINS_SCHEMA, [([n * n], 1) for n in range(30)])
    initial_centres = np.array([[0], [1]])
    criteria = StoppingCriteria()
    baseline = kmeans.fit_histogram(bins_df, initial_centres, criteria)
    original_record = kmeans.IterationCheckpoints.record
    recorded_iterations = []

    def record_or_interrupt(checkpoints, model):
        recorded_iterations.append(model.iterations)
        if recorded_iterations == [1, 2, 3]:
            Path(checkpoints.folder, "iteration-000003.json").write_text(
                '{"iteration": 3, "cen'
            )
            raise KeyboardInterrupt
        original_record(checkpoints, model)

    monkeypatch.setattr(kmeans.IterationCheckpoints, "record", record_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        kmeans.fit_histogram(bins_df, initial_centres, criteria, output)
    resumed = kmeans.fit_histogram(bins_df, initial_centres, criteria, output)

    assert recorded_iterations == [1, 2, 3, *range(3, baseline.iterations + 1)]
    assert resumed.centres.tolist() == baseline.centres.tolist()
    assert resumed.iterations == baseline.iterations


def test_fit_ignores_checkpoints_from_different_input(spark, output):
    for value in 10, 70:
        bins_df = table(spark, BINS_SCHEMA, [([value], 1)])
        assert (
            kmeans.fit_histogram(
                bins_df, np.array([[0]]), StoppingCriteria(), output
            ).centres
            == value
        )


def test_embedding_clusters_match_reference_kmeans(tables):
    vectors = {
        vec_id: vector
        for vec_id, vector in tables.sql(
            "SELECT vec_id, embedding FROM embeddings ORDER BY 1"
        )
        if len(vector or []) == 64
        and all(v is not None and math.isfinite(v) for v in vector)
    }
    points = list(vectors.values())
    initial_centres = [points[i * (len(points) // 32)] for i in range(32) if points]
    centres, iterations = brute_force.kmeans(
        points, initial_centres, lambda _, shift, __: shift < 0.01
    )
    assignments = zip(vectors, brute_force.nearest(points, centres))
    expected = [(vec_id, *assignment, iterations) for vec_id, assignment in assignments]
    assert_same_rows(tables.run(clusters.kmeans_vectors).collect(), expected)


def test_thread_clusters_converge_and_match_reference_profiles(case):
    vectors = list(brute_force.export_vectors(case, 50_000).values())
    rows = sorted(case.run(clusters.thread_clusters_job).collect())
    x_coords = [x for x, _ in vectors]
    num_clusters = sum(min(3, x_coords.count(x)) for x in set(x_coords))
    assert [row.cluster_id for row in rows] == list(range(num_clusters))

    previous_centres = [row.previous_centre for row in rows]
    centres = [row.centre for row in rows]
    assert brute_force.moved(vectors, previous_centres, truncate=True) == centres
    assert brute_force.shift(previous_centres, centres) < 20
    expected_profiles = brute_force.profile_clusters(vectors, centres, 50_000)
    for row in rows:
        assert row[4:] == expected_profiles.get(row.cluster_id, (0, None, None, None))


def test_stored_thread_profiles_match_reference_with_same_initial_centres(tables):
    vectors = tables.sql(
        f"WITH {SCORED_QUESTIONS_CTE} SELECT 50000 * term_index, best_score FROM scored"
    )
    centres = init_random_centres(
        select_scored_questions(extract_question_features(tables.read("postings")))
    ).tolist()
    assert set(map(tuple, centres)) <= set(vectors)
    previous_centres = None
    while (
        previous_centres is None or brute_force.shift(previous_centres, centres) >= 20
    ):
        previous_centres = centres
        centres = brute_force.moved(vectors, centres, truncate=True)

    rows = tables.run(clusters.thread_clusters).collect()
    actual = {
        r.cluster_id: (r.questions, r.term, r.percent, r.median_score) for r in rows
    }
    assert actual == brute_force.profile_clusters(vectors, centres, 50_000)


def test_sampled_threads_are_complete_and_assigned_to_nearest_centre(tables):
    vectors = brute_force.export_vectors(tables, 1)
    rows = tables.run(clusters.thread_clusters_sampled_job).collect()
    assert abs(len(rows) - len(vectors) / 10) <= 1.5 * math.sqrt(len(vectors)) + 2
    assert all(vectors[row.question_id] == (row.x, row.y) for row in rows)

    centres = sorted({row[3:] for row in rows})
    assert len(centres) == len({row.cluster_id for row in rows})
    assignments = brute_force.nearest(
        [row[1:3] for row in rows], [centre[1:] for centre in centres]
    )
    assert [centres[index][0] for index, _ in assignments] == [
        row.cluster_id for row in rows
    ]
    assert_same_rows(tables.run(clusters.thread_clusters_sampled_job).collect(), rows)


def test_approximate_medians_are_within_rank_tolerance(tables):
    scores = dict(
        tables.sql(
            f"WITH {SCORED_QUESTIONS_CTE} SELECT term, list(best_score) FROM scored GROUP BY 1"
        )
    )
    rows = tables.run(clusters.approx_median_scores).collect()
    assert sorted(row.term for row in rows) == sorted(scores)
    for term, num_questions, median in rows:
        assert num_questions == len(scores[term]) and median in scores[term]
        assert sum(score < median for score in scores[term]) <= 0.51 * num_questions
        assert sum(score > median for score in scores[term]) <= 0.51 * num_questions


def make_thread_postings_df(spark, tags):
    lines = [f"1,{i},,,0,{tag}" for i, tag in enumerate(tags)]
    lines += [f"2,{100 + i},,{i},{30 * i}" for i in range(len(tags))]
    return table(spark, "posting_lines", list(enumerate(lines)))


def test_cluster_job_writes_report_and_iteration_checkpoints(spark, output):
    options = {"terms": ["Go"], "clusters": 3, "expected_vectors": 3, "strict": True}
    thread_clusters.cluster_threads(
        make_thread_postings_df(spark, ["Go"] * 3), output, **options
    )

    assert Path(output, "report.txt").read_text().splitlines() == [
        "Best answer scores by cluster",
        *HEADING,
        "      0  Go                (100.0%)            1",
        "     30  Go                (100.0%)            1",
        "     60  Go                (100.0%)            1",
    ]
    (checkpoint,) = (
        json.loads(file.read_text())
        for file in Path(output).glob("iterations/*/*.json")
    )
    assert (checkpoint["shift"], sorted(checkpoint["centres"])) == (
        0,
        [[0, 0], [0, 30], [0, 60]],
    )


@pytest.mark.parametrize(
    "tags, options, complaint",
    [
        (["Go", "Go", "Go", "Cobol"], {"strict": True}, "unknown tag"),
        (["Go", "Go"], {"strict": True}, "fewer than 3"),
        (["Go"], {"expected_vectors": 2}, "expected 2 vectors, found 1"),
    ],
)
def test_cluster_job_rejects_invalid_input(spark, output, tags, options, complaint):
    lines_df = make_thread_postings_df(spark, tags)
    with pytest.raises(InputError, match=complaint):
        thread_clusters.cluster_threads(
            lines_df, output, terms=["Go"], clusters=3, **options
        )


def test_scoring_uses_terms_and_spread_from_saved_model(spark, output):
    QuestionModel(np.array([[0, 0], [7, 29]]), ["Ada", "Go"], 7).save(
        spark, f"{output}/model.json"
    )
    lines_df = make_thread_postings_df(spark, ["Java", "Go"])
    scored_df = thread_clusters.score_export(
        lines_df, output, model=f"{output}/model.json"
    )
    assert scored_df.collect() == [(1, "Go", 30, 1, 1.0)]
