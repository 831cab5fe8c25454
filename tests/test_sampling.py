"""Tests that samples are correctly sized, unbiased, and independent of order and partitioning."""

import math
from collections import Counter

import pytest

from millrace.defaults import TERMS
from millrace.errors import InputError
from millrace.operators import sampling
from millrace.queries import articles, articles_sql, samples
from tests.support import settings, table

SAMPLERS = {
    "fraction": lambda df, seed: sampling.sample_fraction(
        df, ["id"], 0.2, seed
    ).distinct(),
    "exact": lambda df, seed: sampling.sample_exact(df, ["id"], 9, seed),
    "replacement": lambda df, seed: sampling.sample_with_replacement(
        df, ["id"], 9, seed
    ),
    "groups": lambda df, seed: sampling.sample_per_group(
        df, ["id"], "g", [0, 1, 2], 9, seed
    ),
}


def make_range_df(spark, num_rows, num_partitions=2):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr("id", "id % 3 AS g")


@pytest.mark.parametrize("sampler", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_depends_only_on_seed_and_distinct_rows(spark, sampler):
    baseline = sorted(sampler(make_range_df(spark, 200), 1).collect())
    duplicated_df = (
        make_range_df(spark, 200)
        .selectExpr("*", "explode(sequence(1, 10))")
        .drop("col")
    )
    assert sorted(sampler(duplicated_df.repartition(7), 1).collect()) == baseline
    assert sorted(sampler(make_range_df(spark, 200), 2).collect()) != baseline


def test_sample_fraction_selects_ten_percent_uniformly(tables):
    lines = tables.sql("FROM posting_lines ORDER BY line_no")
    sample_counts = Counter(map(tuple, tables.run(samples.sample_fraction).collect()))
    assert sample_counts <= Counter(lines)
    quarters = [
        lines[i * len(lines) // 4 : (i + 1) * len(lines) // 4] for i in range(4)
    ]
    for subset in lines, *quarters:
        assert (
            abs(sum(sample_counts[line] for line in subset) - len(subset) / 10)
            <= 1.5 * len(subset) ** 0.5 + 2
        )


def test_exact_sample_returns_distinct_source_postings(tables):
    source_counts = Counter(
        tables.sql("SELECT DISTINCT id, posting_type, score, tag FROM postings")
    )
    sample_counts = Counter(map(tuple, tables.run(samples.sample_exact).collect()))
    assert sample_counts <= source_counts and sample_counts.total() == min(
        45, len(source_counts)
    )


def test_exact_sample_returns_all_rows_when_size_exceeds_input(spark):
    assert sampling.sample_exact(make_range_df(spark, 5), ["id"], 45).count() == 5


def test_sample_with_replacement_returns_only_source_pixels(tables):
    source_pixels = set(tables.sql("FROM pixels"))
    draws = sorted(tables.run(samples.sample_with_replacement).collect())
    assert [row.draw_no for row in draws] == list(range(32 if source_pixels else 0))
    assert {row[1:] for row in draws} <= source_pixels


def test_draws_with_replacement_are_uniform_and_independent(spark):
    df = table(spark, "id int", [(0,)] * 50 + [(1,), (2,)])
    sampled_df = sampling.sample_with_replacement(df, ["id"], 9000)
    draws = [row.id for row in sorted(sampled_df.collect())]
    pair_counts = Counter(zip(draws[::2], draws[1::2]))
    assert len(pair_counts) == 9 and all(400 < n < 600 for n in pair_counts.values())


def test_sample_with_replacement_has_expected_duplicate_rate(spark):
    draws = sampling.sample_with_replacement(
        make_range_df(spark, 600), ["id"], 600
    ).collect()
    assert abs(len({row.id for row in draws}) - 600 * (1 - 1 / math.e)) < 40
    assert abs(sum(row.id < 300 for row in draws) - 300) < 60


def test_stratified_sample_returns_up_to_three_questions_per_tag(tables):
    questions = tables.sql(
        "SELECT DISTINCT id, tag, score FROM postings WHERE posting_type = 1"
    )
    sampled_rows = tables.run(samples.sample_per_group).collect()
    assert Counter(map(tuple, sampled_rows)) <= Counter(questions)
    tag_counts = Counter(tag for _, tag, _ in questions)
    assert Counter(row.tag for row in sampled_rows) == tag_counts & Counter(TERMS * 3)


def test_two_stage_sampling_of_large_quotas_matches_single_stage(spark):
    def collect_sample():
        sampled_df = sampling.sample_per_group(
            make_range_df(spark, 300), ["id"], "g", [0, 1], 20
        )
        return sorted(sampled_df.collect())

    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        two_stage_sample = collect_sample()
    assert two_stage_sample == collect_sample()


def test_sample_per_group_validates_sample_and_group_sizes(spark):
    with pytest.raises(ValueError, match="do not divide"):
        sampling.sample_per_group(make_range_df(spark, 9), ["id"], "g", [0, 1], 3)
    with pytest.raises(InputError, match=r"\[2, 5\]"):
        sampling.sample_per_group(
            make_range_df(spark, 8), ["id"], "g", [0, 2, 5], 9, strict=True
        )


def test_estimated_term_counts_are_within_five_standard_deviations(tables):
    exact = {term: n for term, n, _ in tables.sql(articles_sql.TERM_RANKING)}
    estimates = dict(tables.run(articles.approx_term_counts).collect())
    assert estimates.keys() == exact.keys()
    for term, n in exact.items():
        assert estimates[term] % 10 == 0 and estimates[term] <= 10 * n
        assert abs(estimates[term] - n) <= 15 * math.sqrt(n) + 20
