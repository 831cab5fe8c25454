"""Tests for job side outputs and validation checks."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.errors import InputError, VerificationError
from millrace.jobs import (
    cohorts,
    indexing,
    ingest,
    outliers,
    postings,
    posts,
    term_ranking,
)
from millrace.jobs.thread_clusters import cluster_thread_sample, cluster_threads
from millrace.operators import threads
from millrace.queries import articles_sql, spatial_sql, threads_sql
from millrace.sinks import keyed_table
from millrace.sinks.report import HEADING
from tests.awkward_tables import BASE_TIMESTAMP, make_article_line
from tests.support import assert_same_rows, table

STRICT_JOBS = {
    ingest.load_articles: "article_lines",
    ingest.load_postings: "posting_lines",
    ingest.load_posts: "feed_pages",
    ingest.load_images: "image_files",
    ingest.load_wide_csv: "survey_lines",
    term_ranking.rank_dump: "article_lines",
    term_ranking.rank_dump_in_any_case: "article_lines",
    cohorts.cohort_report: "survey_lines",
    posts.rank_trending: "feed_pages",
    cluster_threads: "posting_lines",
    cluster_thread_sample: "posting_lines",
}


def read_parquet_rows(directory, *columns):
    """Read the given columns from a Parquet directory as tuples, in filename order."""
    files = sorted(Path(directory).glob("*.parquet"))
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return [tuple(row[name] for name in columns) for row in rows]


@pytest.mark.parametrize("job", STRICT_JOBS, ids=lambda job: job.__name__)
def test_strict_mode_fails_before_writing(awkward, output, job):
    with pytest.raises(InputError):
        job(awkward.read(STRICT_JOBS[job]), output, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "job, folder",
    [
        (ingest.load_articles, "articles"),
        (term_ranking.rank_dump, "articles"),
        (ingest.load_postings, "postings"),
    ],
)
def test_every_input_line_is_accepted_or_quarantined(awkward, output, job, folder):
    job(awkward.read(STRICT_JOBS[job]), output)
    lines = dict(awkward.sql(f"FROM {STRICT_JOBS[job]}"))
    accepted = [
        (n, lines[n])
        for (n,) in read_parquet_rows(f"{output}/{folder}/verdict=accepted", "line_no")
    ]
    quarantined = read_parquet_rows(
        f"{output}/{folder}/verdict=quarantined", "line_no", "raw"
    )
    assert (
        accepted
        and quarantined
        and sorted(accepted + quarantined) == sorted(lines.items())
    )


def test_stripped_prefix_and_suffix_lengths_are_configurable(spark, output):
    lines_df = table(spark, "article_lines", [(1, "[T</title><text>body]]")])
    assert ingest.load_articles(lines_df, output, opening=1, closing=2).collect() == [
        (1, "T", "body")
    ]


def test_malformed_pages_and_invalid_elements_are_quarantined(spark, output):
    bodies = ['[{"text":"iPad","retweets":1},{"text":"no count"}]', "[{", None, "[]"]
    pages = [
        (page_id, "f", BASE_TIMESTAMP, body) for page_id, body in enumerate(bodies)
    ]
    posts.rank_trending(table(spark, "feed_pages", pages), output)
    assert_same_rows(
        read_parquet_rows(
            f"{output}/posts/verdict=quarantined", "page_id", "pos", "problem", "raw"
        ),
        [
            (0, 1, "unusable element", '{"text":"no count"}'),
            (1, None, "unreadable page", "[{"),
            (2, None, "unreadable page", None),
        ],
    )


def test_ranking_job_reports_phase_timings(awkward, output):
    term_ranking.rank_dump(awkward.read("article_lines"), output)
    timings = json.loads(Path(output, "seconds.json").read_text())
    assert list(timings) == ["parsing", "direct ranking", "index ranking"]
    assert read_parquet_rows(f"{output}/ranking", "rank") == list(zip(range(1, 16)))


def test_ranking_job_raises_on_index_mismatch(awkward, output, monkeypatch):
    original_index_entries = term_ranking.index_entries
    monkeypatch.setattr(
        term_ranking, "index_entries", lambda df: original_index_entries(df).limit(3)
    )
    with pytest.raises(VerificationError):
        term_ranking.rank_dump(awkward.read("article_lines"), output)


def test_index_is_partitioned_by_term(awkward, output):
    indexing.build_index(awkward.read("article_lines"), output)
    entries = awkward.sql(articles_sql.INVERTED_INDEX)
    expected = [(line_no,) for term, line_no, *_ in entries if term == "PHP"]
    assert_same_rows(read_parquet_rows(f"{output}/index/term=PHP", "line_no"), expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_index_merge_is_idempotent_and_order_independent(spark, output, order):
    batches = [
        [
            (1, make_article_line("A", "Java PHP")),
            (2, make_article_line("", "Ruby")),
            (3, make_article_line("C", "Perl")),
        ],
        [(4, make_article_line("A", "Java Scala")), (5, make_article_line("C", "CSS"))],
        [(6, make_article_line("C", "no terms"))],
    ]
    for batch_id in *order, order[0]:
        index_df = indexing.merge_into_index(
            table(spark, "article_lines", batches[batch_id]), output
        )
    assert sorted(index_df.collect()) == [
        ("Java", "A", 4),
        ("Ruby", "", 2),
        ("Scala", "A", 4),
    ]


def test_merge_is_atomic_and_idempotent(awkward, output, monkeypatch):
    inputs = awkward.read("postings"), awkward.read("posting_lines")
    original_commit = keyed_table.commit

    def interrupt_merge_commit(df, directory, name):
        if name.endswith("changes"):
            df.write.parquet(f"{directory}/{name}")
            raise KeyboardInterrupt
        original_commit(df, directory, name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_table, "commit", interrupt_merge_commit)
        postings.merge_export(*inputs, output)
    target_df = (
        postings.get_postings_table(awkward.spark, output)
        .read()
        .select(*inputs[0].columns)
    )
    awkward.assert_matches(target_df, "SELECT DISTINCT * FROM postings")

    merged_df, rerun_df = (postings.merge_export(*inputs, output) for _ in range(2))
    awkward.assert_matches(merged_df, threads_sql.MERGED_POSTINGS)
    assert_same_rows(
        rerun_df.drop("outcome").collect(), merged_df.drop("outcome").collect()
    )
    assert {row.outcome for row in rerun_df.collect()} == {"kept", "unchanged"}


def test_split_by_kind_writes_each_row_to_exactly_one_partition(awkward, output):
    postings.split_by_kind(awkward.read("postings"), output)
    columns = awkward.read("postings").columns
    kinds = "question", "answer", "reject"
    partitions = [
        read_parquet_rows(f"{output}/postings/kind={kind}", *columns) for kind in kinds
    ]
    assert all(partitions)
    assert_same_rows(
        [row for partition in partitions for row in partition],
        awkward.sql("FROM postings"),
    )


@pytest.mark.parametrize("ranges", [1, 4, 9])
def test_answers_are_stored_in_ordered_disjoint_ranges(sample, output, ranges):
    postings_df = sample.read("postings")
    partitioned_df = threads.write_range_partitioned(
        threads.answers(postings_df).repartition(3), output, ranges
    )
    ids = [
        read_parquet_rows(directory, "question_id")
        for directory in sorted(Path(output).glob("parent_range=*"))
    ]
    assert ranges - 1 <= len(ids) <= ranges
    assert all(max(lower) < min(upper) for lower, upper in zip(ids, ids[1:]))
    pairs_df = threads.join_questions_to_answers(
        threads.questions(postings_df), partitioned_df
    )
    sample.assert_matches(pairs_df, threads_sql.QUESTION_ANSWER_PAIRS)


def test_filename_order_matches_rank_order(awkward, output, any_plan):
    for directory, ranked_df in (
        ("sorted", postings.export_sorted(awkward.read("postings"), output)),
        ("ranking", posts.rank_trending(awkward.read("feed_pages"), output)),
    ):
        assert read_parquet_rows(f"{output}/{directory}", "rank") == list(
            zip(range(1, ranked_df.count() + 1))
        )


def test_audit_writes_counts_by_problem_type(awkward, output):
    postings.audit_threads(awkward.read("postings"), output)
    expected = Counter(
        problem for _, problem in awkward.sql(threads_sql.LINK_PROBLEMS)
    ).items()
    assert len(expected) == 6
    assert_same_rows(
        read_parquet_rows(f"{output}/counts", "problem", "count"), expected
    )


def test_subject_report_is_one_file_in_rank_order(awkward, output):
    rows = (
        postings.subject_report(awkward.read("postings"), output)
        .orderBy("rank")
        .collect()
    )
    report = Path(output, "report.txt").read_text()
    assert report.splitlines()[1:] == [*HEADING, *(row.line for row in rows)]


def test_export_writes_json_lines_and_overwrites_on_rerun(spark, output):
    for count in 1, 2_000_000_000:
        body = json.dumps([{"text": "two\nlines", "retweets": count}])
        posts.export_posts(
            table(spark, "feed_pages", [(1, "f", BASE_TIMESTAMP, body)]), output
        )
    written = "".join(
        file.read_text() for file in Path(output).glob("posts-jsonl/*.json")
    )
    assert written == '{"user":"f","text":"two\\nlines","retweets":2000000000.0}\n'


def test_outlier_job_writes_inliers_outliers_and_quarantined_bodies(awkward, output):
    outliers.remove_outliers(awkward.read("bodies"), output)
    subdirs = "bodies/outlier=false", "bodies/outlier=true", "quarantine"
    inlier_ids, outlier_ids, quarantined_ids = (
        read_parquet_rows(f"{output}/{subdir}", "body_id") for subdir in subdirs
    )
    assert_same_rows(
        inlier_ids, [row[:1] for row in awkward.sql(spatial_sql.REMAINING_BODIES)]
    )
    assert outlier_ids and quarantined_ids
    assert_same_rows(
        inlier_ids + outlier_ids + quarantined_ids,
        awkward.sql("SELECT body_id FROM bodies"),
    )


@pytest.mark.parametrize("options", [{"distance": 2.0}, {"speed": 1e6}])
def test_outlier_thresholds_are_configurable(awkward, output, options):
    flagged_df = outliers.remove_outliers(
        awkward.read("bodies"), output, grid_side=3, **options
    )
    assert flagged_df.selectExpr("max(cell_x)", "bool_or(outlier)").first() == (
        2,
        False,
    )
