"""Tests for source mixing with systematic sampling."""

from collections import Counter, defaultdict

import pytest

from millrace.llm import queries
from millrace.llm.mixing import mix_sources, plan_mix
from tests.support import assert_same_rows


def group_by_source(plan, key_column="source"):
    groups = defaultdict(list)
    for row in plan:
        groups[row[key_column]].append(row)
    return groups


def assert_near_targets(groups):
    for rows in groups.values():
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows)
        expected_copies = rows[0].target / (rows[0].source_size or 1)
        assert all(abs(row.copies - expected_copies) < 1 for row in rows)
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1


def test_redistributes_excess_budget_until_no_source_exceeds_cap(documents):
    sizes = {"B": [10], "a": [60, 70], "b": [1, 2, 3] * 100, "c": [0], None: [1] * 260}
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        (i, "w " * size or None, None, source) for i, (source, size) in enumerate(pairs)
    ]
    plan = plan_mix(documents(rows), (5, 2, 1), budget=1.5).collect()
    groups = group_by_source(plan)
    targets = {source: group[0].target for source, group in groups.items()}
    assert targets == {"B": 20, "a": 260, "b": 700, "c": 0, None: 520}
    assert_near_targets(groups)
    assert_same_rows(
        plan_mix(documents(rows[::-1], 5), (5, 2, 1), budget=1.5).collect(), plan
    )


def test_emits_planned_number_of_copies(documents, odd_rows):
    docs = documents([*odd_rows, (1, "left out", None, "unnamed")])
    mixed_df = mix_sources(docs, {None: 1}, budget=9)
    assert mixed_df.columns == docs.columns
    copies = Counter((row.doc_id, row.text) for row in mixed_df.collect())
    assert copies == Counter(2 * odd_rows)


def test_handles_empty_corpus_and_rejects_negative_weights(documents):
    assert mix_sources(documents([]), (1,)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents([]), (1, -1))


def test_query_meets_budget(sample, texts):
    plan = sample.run(queries.source_mix).collect()
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (i, len(t.split())) for i, t in texts
    ]
    groups = group_by_source(plan, "source_size")
    assert sum(group[0].target for group in groups.values()) == pytest.approx(
        1.5 * sum(groups)
    )
    assert_near_targets(groups)
