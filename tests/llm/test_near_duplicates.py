"""Tests for near-duplicate grouping with MinHash signatures."""

import random

import pytest

from millrace.llm import queries
from millrace.llm.components import EDGE_SCHEMA, connected_components
from millrace.llm.minhash import MinHash
from millrace.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from millrace.plans.workspace import Workspace
from tests.llm import plain
from tests.support import assert_same_rows, settings, table


@pytest.mark.parametrize("shingle_words, tile_size", [(5, 512), (2, 2)])
def test_groups_match_all_pairs_reference(documents, shingle_words, tile_size):
    rng, texts = random.Random(shingle_words), []
    for cluster in range(8):
        words = plain.generate_words(cluster, 30 * shingle_words)
        for _ in range(20):
            positions = rng.sample(range(len(words)), rng.randint(1 + cluster % 2, 4))
            texts.append(" ".join(plain.replace_words(words, *positions)))
    rng.shuffle(texts)
    expected = plain.find_near_duplicate_groups(list(enumerate(texts)), shingle_words)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 140
    actual = group_near_duplicates(documents(texts), MinHash(shingle_words), tile_size)
    assert_same_rows(actual.collect(), expected)


def test_matches_at_threshold_group_transitively_and_short_texts_have_one_shingle(
    documents,
):
    texts = ["a b c d e", "A b\tc d e f", "b c d e f", "b c d e"]
    texts += ["É", "é", "x", "X ", "x x", "", None]
    actual = (
        group_near_duplicates(documents(texts), MinHash(2)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10]
    assert [row.n_shingles for row in actual] == [4, 5, 4, 3, 1, 1, 1, 1, 1, 0, 0]


def test_keeps_one_row_per_group(documents, odd_rows):
    long_text = odd_rows[3][1]
    null_id_row = odd_rows[6]
    docs = documents([*odd_rows, (1000, long_text[50:]), (1001, ""), null_id_row])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = documents([*dict.fromkeys(odd_rows), (1001, ""), null_id_row])
    assert_same_rows(deduplicated_df.collect(), expected.collect())
    assert drop_near_duplicates(documents([])).collect() == []


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (600, 600),
    ]
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, no_coalesce_conf), Workspace(spark, "test") as workspace:
        actual = connected_components(
            table(spark, EDGE_SCHEMA, edges), workspace
        ).collect()
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_minhash_rejects_too_few_coordinates():
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(threshold=0.3, coordinates=8)


def test_query_matches_all_pairs_reference(sample, texts):
    actual = sample.run(queries.near_duplicate_groups).collect()
    assert_same_rows(actual, plain.find_near_duplicate_groups(texts, 2))
