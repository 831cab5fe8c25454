"""Tests for prefix scans, skew joins, set operations, keyed tables and checkpoint storage."""

import math
import random
from itertools import accumulate
from pathlib import Path
from statistics import median
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from millrace.functions.numbers import distance
from millrace.functions.text import has_token, find_matching_terms
from millrace.operators import sets, threads
from millrace.operators.ordering import (
    prefix_max,
    rank_rows,
    running_max,
    running_min,
    running_sum,
    prefix_scan,
    compute_weighted_medians,
)
from millrace.plans import limits
from millrace.plans.lineage import compute_fingerprint
from millrace.plans.skew import (
    find_hot_keys,
    join_lookup,
    join_skewed,
    skew_join_both_sides,
)
from millrace.plans.storage import make_scratch_path, get_checkpoint_dir
from millrace.sinks.keyed_table import KeyedTable
from tests.support import assert_same_rows, settings, table


@pytest.mark.parametrize("by", [[], ["key"]])
def test_prefix_scan_matches_window_functions(spark, any_plan, by):
    rng = random.Random(3)
    keys = [None, None, "a", "a", "a", "b"]
    values = [None, *range(-5, 6)]
    data = [(rng.choice([*keys, str(i)]), i, rng.choice(values)) for i in range(200)]
    df = table(spark, "key string, seq int, value int", data)
    running_aggs = {
        "total": running_sum("value"),
        "peak_before": running_max("total", include_current=False),
        "low": running_min(expr("total + place")),
    }
    actual_df = prefix_scan(df, [desc("seq")], by, "place", running_aggs)

    window = Window.partitionBy(*by).orderBy(desc("seq"))
    expected_df = (
        df.withColumn("place", row_number().over(window) - 1)
        .withColumn("total", F.sum("value").over(window))
        .withColumn("peak_before", F.max("total").over(window.rowsBetween(-1000, -1)))
        .withColumn("low", F.min(expr("total + place")).over(window))
    )
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_prefix_max_carries_across_batches_and_partitions(spark):
    rng = random.Random(5)
    data = [
        (i, rng.choice([None, rng.randint(-60, 0) + i]) if i else None)
        for i in range(200)
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, small_batch_conf):
        df = table(spark, "seq int, value int", data)
        result_df = prefix_max(df, ["seq"], "place", "peak", col("value"))
        actual = result_df.collect()
        filtered = result_df.filter("place % 10 = 9").collect()

    maxima = accumulate(
        (-math.inf if value is None else value for _, value in data), max
    )
    expected = [
        (seq, value, seq, float(maximum)) for (seq, value), maximum in zip(data, maxima)
    ]
    assert actual == expected
    assert filtered == expected[9::10]


@pytest.mark.parametrize("copies", ["rare", "keep", "drop"])
@pytest.mark.parametrize("size", [4_000, 20_000])
def test_range_partition_size_stays_bounded_as_input_grows(spark, output, size, copies):
    ids_df = spark.range(size)
    with settings(spark, {"spark.millrace.rangeRows": 1_000}):
        df = ids_df if copies == "rare" else ids_df.union(ids_df)
        rank_rows(df, [desc("id")], copies=copies).write.parquet(output)

    parts = [
        pq.read_table(file).to_pylist() for file in sorted(Path(output).glob("part-*"))
    ]
    expected = sorted([*range(size)] * (2 if copies == "keep" else 1), reverse=True)
    assert [(row["rank"], row["id"]) for part in parts for row in part] == [
        *enumerate(expected, 1)
    ]
    assert max(map(len, parts)) < 2_000


def test_deduplicating_scan_rejects_sort_expressions(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, no_coalesce_conf), pytest.raises(
        PySparkException, match="plain columns"
    ):
        prefix_scan(spark.range(100), [expr("-id")], position="place", copies="drop")


def test_weighted_medians_match_medians_of_repeated_values(spark, any_plan):
    rng = random.Random(4)
    bins = [
        (g, rng.randint(-9, 30), rng.randint(1, 2))
        for g in range(1, 40)
        for _ in range(g)
    ]
    expected = [
        (
            group,
            float(
                median(v for g, v, weight in bins for _ in range(weight) if g == group)
            ),
        )
        for group in range(1, 40)
    ]
    medians_df = compute_weighted_medians(
        table(spark, "g int, v int, weight bigint", bins), ["g"], "v"
    )
    assert_same_rows(medians_df.collect(), expected)


@pytest.mark.parametrize(
    "other_rows, ceiling, hot_rows",
    [(100, 999, 200), (10**6, 999, 0), (10**6, 150, 200)],
)
def test_detects_hot_keys_by_row_fraction_or_row_count(
    spark, other_rows, ceiling, hot_rows
):
    df = spark.range(-199, other_rows).selectExpr("greatest(id, 0) AS key")
    with settings(
        spark, {limits.HOT_KEY_ROWS.setting: 50, limits.MAX_KEY_ROWS.setting: ceiling}
    ):
        hot_keys = find_hot_keys(df, ["key"])
    assert (hot_keys.split(df)[1].count() if hot_keys else 0) == hot_rows


def make_skewed_join_inputs(spark):
    left = (
        [(1, n) for n in range(30)]
        + [(None, 0)] * 20
        + [(9, 0)] * 20
        + [(2, 0), (3, 0), (4, 0)]
    )
    right = [(1, "x"), (1, "y"), (2, "z"), (None, "n"), (2**40 + 1, "wide")] + [
        (3, "copy")
    ] * 30
    return table(spark, "key int, n int", left), table(
        spark, "key bigint, s string", right
    )


@pytest.mark.parametrize("join", [join_skewed, join_lookup])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_joins_match_builtin_joins(spark, any_plan, join, how):
    left_df, right_df = make_skewed_join_inputs(spark)
    expected_df = left_df.join(right_df, "key", how)
    assert_same_rows(
        join(left_df, right_df, ["key"], how).collect(), expected_df.collect()
    )


def test_join_handles_skew_on_both_sides(spark, any_plan):
    left_df, right_df = make_skewed_join_inputs(spark)
    expected_df = left_df.join(right_df, "key")
    assert_same_rows(
        skew_join_both_sides(left_df, right_df, ["key"]).collect(),
        expected_df.collect(),
    )


def test_set_operations_are_null_safe(spark):
    left_df, right_df = (
        table(spark, "n int", zip(ns)) for ns in ([1, 1, 2, None], [2, 2, 3, None])
    )
    assert_same_rows(sets.union(left_df, right_df).collect(), zip([1, 2, 3, None]))
    assert_same_rows(sets.intersection(left_df, right_df).collect(), zip([2, None]))
    assert_same_rows(sets.difference(left_df, right_df).collect(), zip([1]))
    assert_same_rows(sets.image(right_df, expr("n DIV 2")).collect(), zip([1, None]))


def test_upsert_by_key_keeps_first_row_from_last_table(spark):
    schema = "key string, seq int"
    datasets = [("a", 1), ("b", 2), ("b", 1)], [("a", 9), ("a", 8)]
    dfs = [table(spark, schema, rows) for rows in datasets]
    assert sorted(sets.upsert_by_key(dfs, ["key"], ["seq"]).collect()) == [
        ("a", 8),
        ("b", 1),
    ]


def test_all_and_any_handle_unanswered_questions(spark):
    rows = [(1, 1, None, None, 0, None), (2, 1, None, None, 0, None)]
    rows += [(3, 2, None, 2, 5, None), (4, 2, None, 2, -5, None)]
    expected_by_quantifier = {
        threads.all_answers: [True, False],
        threads.any_answer: [False, True],
    }
    for quantifier, expected in expected_by_quantifier.items():
        result_df = quantifier(
            table(spark, "postings", rows), expr("answer_score > 0"), "holds"
        )
        assert [
            row.holds for row in result_df.orderBy("question_id").collect()
        ] == expected


def test_distance_is_null_for_mismatched_dimensions(spark):
    pairs_df = table(
        spark, "a array<int>, b array<int>", [([0, 0], [3, 4]), ([0], [3, 4])]
    )
    assert_same_rows(pairs_df.select(distance("a", "b")).collect(), [(5.0,), (None,)])


def test_rejects_invalid_terms(spark):
    for terms in [], [""], ["a", "a"]:
        with pytest.raises(ValueError):
            find_matching_terms("text", terms)
    with pytest.raises(ValueError):
        has_token("text", "two words")


def test_keyed_table_matches_dict_model_across_compactions(spark, output):
    keyed_table = KeyedTable(
        spark, output, "key int, value int", ["key"], compact_after=2
    )
    model = {}
    rng = random.Random(1)
    assert keyed_table.read().collect() == []
    for version in range(8):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        keyed_table.upsert(
            table(spark, "key int, value int, _deleted boolean", changes)
        )
        for key, value, deleted in changes:
            model[key] = None if deleted else value
        assert keyed_table.version() == version
        expected = [(key, value) for key, value in model.items() if value is not None]
        assert_same_rows(keyed_table.read().collect(), expected)
    assert len(keyed_table.superseded()) == 6
    with pytest.raises(ValueError, match="at version 7"):
        keyed_table.replace(keyed_table.read(), version=7)


def test_small_upserts_do_not_rewrite_large_snapshot_and_lookups_are_pushed_down(
    spark, output
):
    keyed_table = KeyedTable(
        spark, output, "key bigint, value bigint", ["key"], compact_after=2
    )
    keyed_table.replace(
        spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    for change in (
        (7, 1, False),
        (8, 0, True),
        (7, 2, False),
        (9, 3, False),
        (7, 4, False),
    ):
        keyed_table.upsert(
            table(spark, f"{keyed_table.schema}, _deleted boolean", [change])
        )
    assert not any(name.endswith("snapshot") for name in keyed_table.superseded())
    assert len(keyed_table.superseded()) == 4
    matched_df = keyed_table.read(
        matching=table(spark, "key bigint", [(7,), (8,), (9,)])
    )
    assert (
        "In(key, [7,8,9])" in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(matched_df.collect()) == [(7, 4), (9, 3)]


def test_fingerprint_depends_on_content_and_options_but_not_row_order(spark):
    def fingerprint(values, *options):
        return compute_fingerprint(table(spark, "n int", zip(values)), *options)

    assert fingerprint([1, 2, 3]) == fingerprint([3, 1, 2])
    assert (
        len(
            {
                fingerprint([1, 2, 3]),
                fingerprint([1, 2, 3], "option"),
                fingerprint([1, 2, 2]),
                fingerprint([1, 3, 3]),
                fingerprint([]),
            }
        )
        == 5
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
