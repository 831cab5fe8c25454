"""Tests for physical plans: scans, shuffles and skew handling."""

import re
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from millrace.operators import raster, series, sets, spatial, threads
from millrace.operators.ordering import rank_rows
from millrace.plans import limits, storage
from millrace.plans.skew import join_lookup
from millrace.queries import (
    articles,
    clusters,
    cohorts,
    images,
    posts,
    routes,
    samples,
    words,
)
from millrace.queries import series as series_queries
from millrace.queries import threads as thread_queries
from millrace.sources.mixed_images import parse_mixed_images
from millrace.sources.quarantine import build_error_columns, quarantine_invalid_rows
from tests.support import settings, table

ROWS, TASKS = 60_000, 16

# Every third row has the key 0, and the other keys have two rows each.
SKEWED_KEY_SQL = "if(id % 3 = 0, 0, id DIV 3 + 1)"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def generate_df(spark, *columns):
    return spark.range(0, ROWS, 1, TASKS).selectExpr(*columns)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (articles.filter_by_token, 0),
        (posts.length_budget, 0),
        (routes.read_text_grid, 0),
        (samples.sample_fraction, 0),
        (series_queries.nesting_balance, 0),
        (thread_queries.merged_smallest_k, 0),
        (words.char_signature, 0),
        (articles.rank_terms, 1),
        (clusters.category_vectors, 1),
        (cohorts.cohort_means, 1),
        (posts.distinct_by_key, 1),
        (series_queries.running_max_ratio, 1),
        (thread_queries.set_difference, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_queries_have_expected_shuffle_count_and_no_python_udfs(
    sample, query, shuffles
):
    plan = get_executed_plan(sample.run(query))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def test_prefix_max_scans_sorted_blocks_without_extra_shuffle(sample):
    plan = get_executed_plan(sample.run(series_queries.global_prefix_max))
    assert "Exchange" not in plan and plan.count("Scan ") == 1


def test_blur_shuffles_once(sample):
    assert get_executed_plan(sample.run(images.box_blur)).count("Exchange ") == 1


@pytest.mark.parametrize(
    "query", [words.multiset_containment, words.phrase_anagrams, articles.term_overlap]
)
def test_matching_avoids_cartesian_and_nested_loop_joins(sample, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_executed_plan(sample.run(query))
    )


def test_filters_and_projections_are_pushed_down(sample):
    plan = get_executed_plan(sample.run(thread_queries.set_union))
    assert "EqualTo(posting_type,2)" in plan and "GreaterThan(score,0)" in plan
    assert "tag" not in plan.replace("Stage", "")


def test_filters_do_not_duplicate_json_parsing(sample):
    assert (
        get_executed_plan(sample.run(posts.filter_by_keywords)).count("parseJson") == 1
    )


@pytest.mark.parametrize("limit, broadcast", [(50_000, True), (5_000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, limit, broadcast):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    explicit_broadcast_conf = {
        limits.MAX_BROADCAST_BYTES.setting: limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, explicit_broadcast_conf):
        assert (
            "Broadcast"
            in get_executed_plan(join_lookup(spark.range(99), lookup_df, ["id"]))
        ) == broadcast


def test_quarantine_starts_writing_before_task_input_is_exhausted(spark, output):
    def append_open_file_count(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 20
        open_file_count = 0
        while open_file_count < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
            open_file_count = len(list(Path(output).rglob("verdict=*/part-*")))
        yield pa.record_batch([[-open_file_count]], schema=batch.schema)

    df = spark.range(1, ROWS + 1, 1, 1).mapInArrow(append_open_file_count, "id long")
    error_reason = when(col("id") % 2 == 1, "odd")
    valid_df = quarantine_invalid_rows(
        df.select("id", *build_error_columns(error_reason, "id")), output
    )
    assert sorted(row.id for row in valid_df.collect()) == [-2, *range(2, ROWS + 1, 2)]
    assert spark.read.parquet(f"{output}/verdict=quarantined").count() == ROWS // 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_last_concurrent_write_restores_session_conf(spark, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = spark.range(1)
    started = {"first": threading.Event(), "second": threading.Event()}

    def blocking_store(df, path, label):
        started[path].set()
        assert started["second"].wait(20) if path == "first" else first_write.result(20)
        return spark.conf.get(conf_key)

    monkeypatch.setattr(storage, "store", blocking_store)
    with ThreadPoolExecutor() as pool:
        first_write = pool.submit(storage.store_apart, df, "first", "id")
        assert started["first"].wait(20)
        assert storage.store_apart(df, "second", "id") == first_write.result() == "8"
    assert spark.conf.get(conf_key) == "0"


def test_image_key_join_avoids_sort_and_broadcast(spark):
    # The corrupt file is synthetic test data.
    parsed_df = parse_mixed_images(table(spark, "image_files", [(1, b"no picture")]))
    assert not re.search("Sort|Broadcast", get_executed_plan(parsed_df))
    assert parsed_df.select("file_id", "problem").collect() == [
        (1, "unreadable picture")
    ]


def pairs_of_a_hot_thread(spark):
    questions_df = generate_df(
        spark, "id AS question_id", "0 AS question_score", "'' AS tag"
    )
    answers_df = generate_df(
        spark,
        f"{SKEWED_KEY_SQL} AS question_id",
        "id AS answer_id",
        "0 AS answer_score",
    )
    return threads.join_questions_to_answers(
        questions_df.withColumn("accepted_answer", lit(0)), answers_df
    )


def pages_of_a_hot_thread(spark):
    common_columns = "0L AS accepted_answer", "0 AS score", "'' AS tag"
    questions_df = generate_df(
        spark, "id", "1 AS posting_type", "0L AS parent_id", *common_columns
    )
    answers_df = generate_df(
        spark, f"id + {ROWS}", "2", SKEWED_KEY_SQL, *common_columns
    )
    return threads.paginate_threads(
        questions_df.union(answers_df), page_size=50
    ).select(explode("answers"))


def members_among_copies(spark):
    return sets.semi_join(
        generate_df(spark, f"{SKEWED_KEY_SQL} AS id"), generate_df(spark, "id")
    )


def ranks_among_ties(spark):
    return rank_rows(
        generate_df(spark, f"{SKEWED_KEY_SQL} AS score", "id"), ["score", "id"]
    )


def sight_along_a_long_series(spark):
    points_df = generate_df(spark, f"{SKEWED_KEY_SQL} AS key", "id", "1D AS value")
    return series.compute_line_of_sight(points_df, ["id"], ["key"])


def sight_along_copies(spark):
    single_partition_df = generate_df(
        spark, f"{SKEWED_KEY_SQL} AS id", "1D AS value"
    ).coalesce(1)
    return series.compute_line_of_sight(single_partition_df, ["id"])


def outliers_of_a_large_snapshot(spark):
    measures = (f"double(id) AS {name}" for name in spatial.MEASURE_COLUMNS)
    with settings(spark, {limits.MAX_BROADCAST_BYTES.setting: 1000}):
        return spatial.flag_outliers(
            generate_df(spark, f"{SKEWED_KEY_SQL} AS snapshot_id", *measures)
        )


def blur_of_a_mosaic(spark):
    coord_columns = "int(id % 300) AS x", "int(id DIV 300) AS y"
    return raster.box_blur(
        generate_df(spark, "1L AS image_id", *coord_columns, "0 AS argb"), tile_side=16
    )


@pytest.mark.parametrize(
    "build",
    [
        pairs_of_a_hot_thread,
        pages_of_a_hot_thread,
        members_among_copies,
        ranks_among_ties,
        sight_along_a_long_series,
        sight_along_copies,
        outliers_of_a_large_snapshot,
        blur_of_a_mosaic,
    ],
)
def test_skewed_key_is_distributed_across_partitions(spark, build):
    cluster_like_conf = {
        limits.HOT_KEY_ROWS.setting: 1000,
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, cluster_like_conf):
        result = build(spark).withColumn("task", spark_partition_id()).toArrow()
    assert len(result) == ROWS
    assert max(Counter(result["task"].to_pylist()).values()) < ROWS / 7
