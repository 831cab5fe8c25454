"""Tests for benchmark contamination detection with spaced seeds."""

import itertools
import random

import pytest

from millrace.llm import queries
from millrace.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm import plain
from tests.support import assert_same_rows, table

BENCHMARK_ITEM_WORDS = plain.generate_words("item", 30)


def make_benchmark_df(spark, *items):
    return table(spark, "item_id long, text string", list(enumerate(items)))


def test_overlaps_match_brute_force_search(spark, documents):
    rng = random.Random(1)
    edits = [
        *itertools.combinations(range(13), 2),
        *(rng.sample(range(13), 3) for _ in range(20)),
    ]
    passages = [
        plain.replace_words(BENCHMARK_ITEM_WORDS[5:18], *positions)
        for positions in edits
    ]
    passages += [
        plain.replace_words(BENCHMARK_ITEM_WORDS, *rng.sample(range(30), 7))
        for _ in range(40)
    ]
    short = plain.generate_words("short", 9)
    passages += [
        BENCHMARK_ITEM_WORDS[:12],
        short,
        plain.replace_words(short, 8),
        short[:4],
    ]
    texts = [
        " ".join(["pre"] * (i % 3) + p + ["post"] * (i % 2))
        for i, p in enumerate(passages)
    ]
    items = [
        " ".join(BENCHMARK_ITEM_WORDS),
        " ".join(short),
        " ".join(short[:4]),
        "",
        None,
    ]

    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if plain.overlaps(text, item)
    ]
    assert 80 < len(expected) < len(texts) - 20
    actual = find_overlaps(
        documents(texts), make_benchmark_df(spark, *items), filter_cells=2
    )
    assert_same_rows(actual.select("doc_id", "item_id").collect(), expected)


def test_locates_overlap_ignoring_case_and_punctuation(spark, documents):
    text = "One, two: " + ",\n".join(BENCHMARK_ITEM_WORDS[:15]).upper()
    actual = find_overlaps(
        documents([text]), make_benchmark_df(spark, " ".join(BENCHMARK_ITEM_WORDS))
    )
    assert actual.collect() == [(0, 0, 2, 17, 0.5)]


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark, documents, odd_rows):
    leaked = " ".join(BENCHMARK_ITEM_WORDS)
    docs = documents([*odd_rows, (1, leaked), (1, leaked), (None, leaked)])
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, leaked, leaked))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.collect(), documents(odd_rows).collect())


def test_empty_tables_have_no_overlaps(spark, documents):
    assert (
        flag_contaminated(
            documents([]), make_benchmark_df(spark, " ".join(BENCHMARK_ITEM_WORDS))
        ).collect()
        == []
    )
    assert flag_contaminated(documents(["a"]), make_benchmark_df(spark)).collect() == [
        (0, False, 0, 0.0)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("1111111",))


def test_query_flags_documents_overlapping_benchmark_items(sample, texts):
    items = sample.sql(f"SELECT text FROM '{sample.folder}/benchmark.parquet'")
    items = " stop stop stop ".join(item for (item,) in items)
    expected = [(doc_id, plain.overlaps(text, items)) for doc_id, text in texts]
    assert any(flag for _, flag in expected)
    flagged_df = sample.run(queries.benchmark_contamination)
    assert_same_rows(flagged_df.select("doc_id", "contaminated").collect(), expected)
