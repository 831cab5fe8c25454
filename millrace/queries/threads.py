"""Question and answer queries: ingestion, joins, grouping, audits, sorting and set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.defaults import TERMS
from millrace.functions.text import term_index
from millrace.jobs import postings as jobs
from millrace.jobs.ingest import load_postings
from millrace.operators import sets, threads
from millrace.operators.ordering import rank_top_k
from millrace.operators.question_clusters import DEFAULT_TERM_SPREAD
from millrace.plans.storage import make_scratch_path
from millrace.sources.postings import parse_postings
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.tables import read_table

LOWEST_SCORES_LIMIT = 1000


def read_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored questions and answers."""
    return read_table(spark, data_dir, "postings")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the newer postings export."""
    return read_table(spark, data_dir, "posting_lines")


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into a typed table and return the stored rows."""
    return load_postings(
        read_export_lines(spark, data_dir), make_scratch_path(spark, "postings")
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the question rows, pushing the predicate down to the Parquet scan."""
    return threads.questions(read_stored_postings(spark, data_dir))


def split_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the postings into question and answer tables."""
    return jobs.split_by_kind(
        read_stored_postings(spark, data_dir), make_scratch_path(spark, "split")
    )


def join_parent_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each question row to its answer rows."""
    postings = read_stored_postings(spark, data_dir)
    return threads.join_questions_to_answers(
        threads.questions(postings), threads.answers(postings)
    )


def join_prepartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the answers range-partitioned by question id, then join them to their questions."""
    postings = read_stored_postings(spark, data_dir)
    partitioned_answers = threads.write_range_partitioned(
        threads.answers(postings), make_scratch_path(spark, "answers")
    )
    return threads.join_questions_to_answers(
        threads.questions(postings), partitioned_answers
    )


def group_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each question's answers into paginated arrays."""
    return threads.paginate_threads(read_stored_postings(spark, data_dir))


def best_child_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answered question's best answer score and its tag's clustering coordinate."""
    term_x = (term_index("tag", TERMS).cast("bigint") * DEFAULT_TERM_SPREAD).alias(
        "term_x"
    )
    best_scores = threads.compute_best_scores(read_stored_postings(spark, data_dir))
    return best_scores.select("question_id", "tag", "n_answers", "best_score", term_x)


def group_forall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions that have no answer with a negative score."""
    flag_column = "all_nonnegative"
    condition = expr("answer_score >= 0")
    flagged_questions = threads.all_answers(
        read_stored_postings(spark, data_dir), condition, flag_column
    )
    return flagged_questions.select("question_id", "n_answers", flag_column)


def upvoted_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions that have at least one answer with a positive score."""
    flag_column = "has_upvoted_answer"
    condition = expr("answer_score > 0")
    flagged_questions = threads.any_answer(
        read_stored_postings(spark, data_dir), condition, flag_column
    )
    return flagged_questions.select("question_id", "n_answers", flag_column)


def group_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions where another answer scores higher than the accepted answer."""
    return threads.flag_outscored_accepted_answers(
        read_stored_postings(spark, data_dir)
    )


def merge_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the stored postings and return each row with its merge outcome."""
    postings = read_stored_postings(spark, data_dir)
    lines = read_export_lines(spark, data_dir)
    return jobs.merge_export(postings, lines, make_scratch_path(spark, "merged"))


def thread_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that a question-answer join would drop or mismatch, with the reason."""
    return jobs.audit_threads(
        read_stored_postings(spark, data_dir), make_scratch_path(spark, "audit")
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subject report and return its lines."""
    return jobs.subject_report(
        read_stored_postings(spark, data_dir), make_scratch_path(spark, "report")
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the postings globally and assign row numbers."""
    return jobs.export_sorted(
        read_stored_postings(spark, data_dir), make_scratch_path(spark, "sorted")
    )


def merged_smallest_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest scores across the stored and exported postings, including duplicates."""
    stored = read_stored_postings(spark, data_dir).selectExpr(
        "score", "id", "'stored' AS origin"
    )
    exported = get_valid_rows(parse_postings(read_export_lines(spark, data_dir)))
    merged = stored.union(exported.selectExpr("score", "id", "'export' AS origin"))
    return rank_top_k(merged, merged.columns, LOWEST_SCORES_LIMIT).select(
        "rank", *merged.columns
    )


def keep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the accepted answers with a semi join on answer id."""
    answers = read_stored_postings(spark, data_dir).filter(threads.IS_ANSWER)
    return sets.semi_join(
        answers.select("id", "parent_id", "score"),
        _read_accepted_answer_ids(spark, data_dir),
    )


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of answers that were accepted or upvoted."""
    return sets.union(
        _read_accepted_answer_ids(spark, data_dir),
        _read_upvoted_answer_ids(spark, data_dir),
    )


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of answers that were both accepted and upvoted."""
    return sets.intersection(
        _read_accepted_answer_ids(spark, data_dir),
        _read_upvoted_answer_ids(spark, data_dir),
    )


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of answers that were accepted but not upvoted."""
    return sets.difference(
        _read_accepted_answer_ids(spark, data_dir),
        _read_upvoted_answer_ids(spark, data_dir),
    )


def _read_accepted_answer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = threads.questions(read_stored_postings(spark, data_dir))
    return questions.selectExpr("accepted_answer AS id").filter("id IS NOT NULL")


def _read_upvoted_answer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_stored_postings(spark, data_dir)
        .filter(f"{threads.IS_ANSWER} AND score > 0")
        .select("id")
    )
