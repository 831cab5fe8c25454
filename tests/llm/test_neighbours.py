"""Tests for nearest neighbour search over learned partitions."""

import math

import numpy as np

from millrace.llm import queries, routing
from millrace.llm.neighbours import build_index, recall_by_probes, search
from tests.llm import plain
from tests.support import assert_same_rows, table

SCHEMA = "vec_id long, embedding array<float>, partition string"


def make_clustered_vectors(count, num_clusters):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 16))[np.arange(count) % num_clusters]
    return (centres + 0.2 * rng.normal(size=centres.shape)).astype(np.float32)


def to_ranked_rows(neighbours):
    return [
        (q, rank, *hit)
        for q, hits in neighbours.items()
        for rank, hit in enumerate(hits, 1)
    ]


def test_graph_partitions_are_balanced_and_preserve_clusters():
    graph = routing.build_knn_graph(make_clustered_vectors(400, 8), 5)
    labels = routing.partition_graph(graph, 8, np.random.default_rng(0))
    assert list(np.bincount(labels)) == [50] * 8
    assert (labels[graph] == labels[:, None]).mean() > 0.95


def test_clustered_search_has_high_recall_with_few_probes_and_is_exact_with_all(spark):
    vectors = dict(enumerate(make_clustered_vectors(400, 8).tolist()))
    vectors |= {duplicate_id: vectors[0] for duplicate_id in range(400, 600)}
    df = table(spark, SCHEMA, [(*item, "mine") for item in vectors.items()])
    index = build_index(df, partitions=8, sample_size=300)
    query_df = df.filter("vec_id % 9 = 0")
    assert index.sizes.sum() == len(vectors)
    assert recall_by_probes(index, query_df, k=10)[1] > 0.95
    actual = search(index, query_df, k=10, probes=8, block_values=16 * 30)
    assert sorted(actual.collect()) == to_ranked_rows(
        plain.find_nearest_neighbours(vectors, range(0, 600, 9), 10)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], 2: [-2.0, 3e38], 3: [1.0, 0.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [(1, [1.0]), *[(2, valid[2])] * 2, (3, valid[3]), (None, [1.0])]
    rows += enumerate(invalid, 4)
    df = table(spark, SCHEMA, [(*row, "mine") for row in rows])
    expected = plain.find_nearest_neighbours(
        {i: np.float32(vector) for i, vector in valid.items()}, valid, 20
    )
    assert_same_rows(
        search(build_index(df), df, probes=1).collect(), to_ranked_rows(expected)
    )


def test_empty_or_single_vector_index_returns_no_neighbours(spark):
    for rows in [], [(1, [1.0], "mine")]:
        df = table(spark, SCHEMA, rows)
        assert search(build_index(df), df).collect() == []


def test_query_recall_is_at_least_90_percent(sample):
    vectors = dict(sample.sql("SELECT vec_id, embedding FROM embeddings"))
    expected = to_ranked_rows(
        plain.find_nearest_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    )
    actual = sample.run(queries.nearest_embeddings).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    hits = {(q, i, score) for q, _, i, score in actual} & {
        (q, i, s) for q, _, i, s in expected
    }
    assert len(hits) >= 0.9 * len(expected)
