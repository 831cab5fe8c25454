"""Small test cases that can be verified by hand and also serve as operator usage examples."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from millrace.functions.text import (
    character_counts,
    remaining_length,
    warning_level,
    word_signature,
)
from millrace.operators import (
    anagrams,
    graph,
    kmeans,
    prefix_codes,
    question_clusters,
    raster,
    series,
    spatial,
    terms,
    threads,
)
from millrace.operators.lloyd import StoppingCriteria
from millrace.sources.grids import explode_grid_cells
from tests.support import table


def make_single_column_df(spark, schema, values):
    return table(spark, schema, zip(values))


def test_ranks_terms_by_direct_count_inverted_index_and_join(spark):
    vocabulary = ["Scala", "Java", "Groovy", "Ada"]
    texts = [
        "Groovy and Erlang",
        "Scala on Java",
        "Scala Scala",
        "Haskell or Java",
        "just Java",
    ]
    mentions_df = terms.with_mentions(
        make_single_column_df(spark, "text string", texts), vocabulary
    )
    expected = [("Java", 3, 1), ("Scala", 2, 2), ("Groovy", 1, 3)]

    direct_counts_df = terms.count_mentions(mentions_df, vocabulary)
    assert terms.rank_terms(direct_counts_df, vocabulary).collect() == [
        *expected,
        ("Ada", 0, 4),
    ]
    index_counts_df = terms.count_articles_per_term(terms.index_entries(mentions_df))
    assert terms.rank_terms(index_counts_df, vocabulary).collect() == expected
    words_df = make_single_column_df(spark, "word string", vocabulary)
    join_ranking_df = terms.rank_vocabulary(
        make_single_column_df(spark, "text string", texts), words_df
    )
    assert join_ranking_df.orderBy("rank").collect() == expected


def test_best_scores_clamp_to_zero_and_exclude_unmatched_postings(spark):
    questions = [(question_id, 1, None, None, 0, "Java") for question_id in (1, 2, 3)]
    parents_and_scores = [(1, 3), (1, 9), (2, -4), (99, 5)]
    answers = [
        (10 + i, 2, None, *fields, None) for i, fields in enumerate(parents_and_scores)
    ]
    best_scores_df = threads.compute_best_scores(
        table(spark, "postings", questions + answers)
    )
    assert sorted(best_scores_df.select("question_id", "best_score").collect()) == [
        (1, 9),
        (2, 0),
    ]


def test_profiles_cluster_with_mixed_terms(spark):
    scores_df = table(
        spark, "term_index int, best_score int", [(1, 1), (1, 2), (1, 5), (2, 8)]
    )
    model = question_clusters.QuestionModel(np.array([[0, 0]]))
    profile_df = question_clusters.profile_clusters(
        question_clusters.build_score_histogram(scores_df), model
    )
    assert profile_df.collect() == [(0, "Java", 75.0, 4, 3, 1)]


def test_assigns_nearest_centre_and_breaks_ties_by_lowest_index(spark):
    vectors = [[-1.0, -1.0], [-1.0, 1.0], [0.0, 5.0], [1.0, -1.0], [1.0, 1.0]]
    points_df = make_single_column_df(spark, "vector array<double>", vectors)
    assigned_df = kmeans.with_nearest_centre(
        points_df, np.array([[1.0, 0.0], [-1.0, 0.0]])
    )
    assert [row.cluster_id for row in sorted(assigned_df.collect())] == [1, 1, 0, 0, 0]


def test_empty_cluster_centre_is_unchanged(spark):
    empty_df = make_single_column_df(spark, "vector array<double>", [])
    model = kmeans.fit(empty_df, np.ones((1, 3)), StoppingCriteria())
    assert (model.centres.tolist(), model.tally.sizes.tolist()) == ([[1, 1, 1]], [0])


def test_signature_character_counts_are_case_insensitive(spark):
    (counts,) = (
        spark.range(1).select(character_counts(word_signature(lit("Robert")))).first()
    )
    assert counts == [("b", 1), ("e", 1), ("o", 1), ("r", 2), ("t", 1)]


def test_anagram_lookup_includes_the_input_word(spark):
    words_df = make_single_column_df(
        spark, "word string", ["ate", "eat", "tea", "teat"]
    )
    actual_df = anagrams.look_up_anagrams(
        make_single_column_df(spark, "probe string", ["eat", "zzz"]), words_df
    )
    assert sorted(actual_df.collect()) == [
        ("eat", "ate"),
        ("eat", "eat"),
        ("eat", "tea"),
    ]


def test_phrase_anagrams_include_all_word_permutations(spark):
    word_sets = ["Rex Lin Zulu", "Rex nil Zulu", "Rex null Uzi", "Linux rulez"]
    words_df = make_single_column_df(spark, "word string", " ".join(word_sets).split())
    phrases_df = make_single_column_df(spark, "phrase string", ["Linux rulez"])
    actual = anagrams.find_phrase_anagrams(
        phrases_df, "phrase", words_df, max_words=3
    ).collect()
    expected = [
        list(perm) for word_set in word_sets for perm in permutations(word_set.split())
    ]
    assert len(actual) == 20 and sorted(row.words for row in actual) == sorted(expected)


def test_two_least_frequent_symbols_merge_first(spark):
    histograms_df = prefix_codes.build_text_histograms(
        make_single_column_df(spark, "text string", ["xtx", "extx"])
    )
    codes_df = prefix_codes.fit_codes(prefix_codes.sum_symbol_weights(histograms_df))
    assert sorted(codes_df.collect()) == [("e", 1, "00"), ("t", 2, "01"), ("x", 4, "1")]


def test_line_of_sight_computes_running_max_ratio(spark):
    heights_df = table(spark, "step int, value double", enumerate([0.0, 1.0, 8.0, 9.0]))
    actual_df = series.compute_line_of_sight(heights_df, ["step"]).orderBy("pos")
    assert [row.max_ratio for row in actual_df.collect()] == [0, 1, 4, 4]


def test_detects_balanced_and_unbalanced_brackets(spark):
    balanced = ["", ".", "()", "(a(b)c)"]
    unbalanced = ["(", ")(", "())(", ":-)"]
    texts_df = table(
        spark, "key string, text string", zip(*[balanced + unbalanced] * 2)
    )
    balanced_by_key = dict(
        series.compute_nesting_per_text(texts_df).select("key", "balanced").collect()
    )
    assert balanced_by_key == dict.fromkeys(balanced, True) | dict.fromkeys(
        unbalanced, False
    )


def test_event_log_nesting_is_computed_per_key(spark):
    rows = [("a", 1, "("), ("b", 2, ")"), ("a", 3, ")"), ("b", 4, "(")]
    events_df = table(spark, "key string, seq int, text string", rows)
    nesting_df = series.compute_nesting_across_texts(
        events_df, ["seq"], by=["key"]
    ).filter("seq > 2")
    assert sorted(nesting_df.collect()) == [
        ("a", 3, 0, 0, True),
        ("b", 4, 0, -1, False),
    ]


@pytest.mark.parametrize(
    "blues, radius, third_row",
    [
        ([[0, 1, 2], [3, 4, 5], [6, 7, 8], [50, 11, 16]], 1, [13, 12, 8]),
        ([[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]], 2, [4, 5, 5, 6]),
    ],
)
def test_box_blur_on_single_channel(spark, blues, radius, third_row):
    pixels = [
        (1, x, y, blue) for y, row in enumerate(blues) for x, blue in enumerate(row)
    ]
    blurred_df = (
        raster.box_blur(table(spark, "pixels", pixels), radius)
        .filter("y = 2")
        .orderBy("x")
    )
    assert [pixel.argb for pixel in blurred_df.collect()] == third_row


def test_grid_and_quadtree_aggregation_with_single_nonzero_mass(spark):
    masses_and_positions = [(0.0, 1.0, 1.0), (123.0, 25.0, 47.0), (0.0, 97.0, 97.0)]
    rows = [
        (body_id, 1, *fields, 0.0, 0.0)
        for body_id, fields in enumerate(masses_and_positions)
    ]
    bodies_df = table(spark, "bodies", rows)
    assert spatial.aggregate_grid_cells(bodies_df).filter("mass > 0").collect() == [
        (1, 2, 3, 1, 123.0)
    ]
    quadtree_df = spatial.rollup_quadtree(bodies_df, full_depth=0, max_depth=1).drop(
        "snapshot_id"
    )
    assert sorted(quadtree_df.collect()) == [
        (0, 0, 0, 3, 123.0, 25.0, 47.0),
        (1, 0, 0, 2, 123.0, 25.0, 47.0),
        (1, 0, 1, 0, 0.0, 25.0, 73.0),
        (1, 1, 0, 0, 0.0, 73.0, 25.0),
        (1, 1, 1, 1, 0.0, 73.0, 73.0),
    ]


def test_finds_shortest_path_in_custom_state_space(spark, output):
    """Find the shortest move sequence that rolls a 1x1x2 block upright onto the goal cell."""
    layout = "ooo\noSoooo\nooooooooo\n-ooooooooo\n-----ooToo\n------ooo"
    cells = explode_grid_cells(table(spark, "terrains", [(1, layout)])).collect()
    symbol_by_cell = {100 * cell.row_no + cell.col_no: cell.symbol for cell in cells}
    # Each state holds the IDs of the first and last cells occupied by the block.
    states = [
        (cell, cell + offset)
        for cell in symbol_by_cell
        for offset in (0, 1, 100)
        if cell + offset in symbol_by_cell
    ]

    def get_next_state(first, last, step):
        occupied_cells = {first + step, last + step * (2 if first == last else 1)} - {
            first,
            last,
        }
        return min(occupied_cells), max(occupied_cells)

    edges = [
        (states.index(state), states.index(get_next_state(*state, step)), move, True)
        for state in states
        for move, step in zip(graph.MOVES, (-1, 1, -100, 100))
        if get_next_state(*state, step) in states
    ]
    upright_state_ids = {
        symbol: states.index((cell, cell)) for cell, symbol in symbol_by_cell.items()
    }
    goals_df = make_single_column_df(spark, "goal bigint", [upright_state_ids["T"]])
    paths_df = graph.find_shortest_paths(
        table(spark, "edges", edges), upright_state_ids["S"], goals_df, output
    )
    assert paths_df.first().moves == [
        "Right",
        "Right",
        "Down",
        "Right",
        "Right",
        "Right",
        "Down",
    ]


def test_warning_level_thresholds(spark):
    texts_df = make_single_column_df(
        spark, "text string", ["😀" * n for n in (88, 125, 126, 140, 141)]
    )
    remaining_df = texts_df.select(remaining_length("text").alias("n"))
    warning_levels = dict(remaining_df.select("n", warning_level("n")).collect())
    assert warning_levels == {
        52: "green",
        15: "green",
        14: "orange",
        0: "orange",
        -1: "red",
    }
