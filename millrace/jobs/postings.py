"""Maintenance jobs for stored questions and answers: split, merge, audit and export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from millrace.defaults import TERMS
from millrace.jobs.ingest import load_postings
from millrace.operators import threads
from millrace.operators.ordering import first_per_key, rank_rows
from millrace.operators.question_clusters import profile_terms, build_score_histogram
from millrace.plans.storage import store, store_apart
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.report import with_report_line, write_report
from millrace.sources.tables import SCHEMAS

_VALUE_COLUMNS = ("posting_type", "accepted_answer", "parent_id", "score", "tag")


def split_by_kind(postings: DataFrame, output: str) -> DataFrame:
    """Write postings partitioned by kind in one pass, and return all but the rejected rows."""
    stored_df = store_apart(threads.with_kind(postings), f"{output}/postings", "kind")
    return stored_df.filter("kind != 'reject'").drop("posting_type")


def get_postings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the merge target table. Each row records its latest merge number and outcome."""
    schema = f"{SCHEMAS['postings']}, merge_no bigint, outcome string"
    return KeyedTable(spark, f"{output}/target", schema, ["id"])


def merge_export(
    postings: DataFrame, lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Upsert a raw export by id. The first run initialises the target table from ``postings``.

    The export is deduplicated to the first valid line per id, and only its rows are written.
    Returns all rows with this merge's outcome: ``inserted``, ``updated``, ``unchanged`` or
    ``kept`` (absent from the export).
    """
    target = get_postings_table(postings.sparkSession, output)
    source_df = load_postings(lines, output, strict=strict)
    if target.version() < 0:
        initial_df = postings.distinct().sortWithinPartitions("id")
        target.replace(
            initial_df.selectExpr("*", "0L AS merge_no", "'kept' AS outcome")
        )
    merge_no = target.version() + 1
    values_expr = f"struct({', '.join(_VALUE_COLUMNS)})"
    outcome_expr = f"""CASE WHEN stored IS NULL THEN 'inserted'
                       WHEN stored = {values_expr} THEN 'unchanged' ELSE 'updated' END AS outcome"""
    existing_df = target.read(matching=source_df.select("id")).selectExpr(
        "id", f"{values_expr} AS stored"
    )
    joined_df = first_per_key(source_df, ["id"], ["line_no"]).join(
        existing_df, "id", "left"
    )
    target.upsert(
        joined_df.selectExpr("*", f"{merge_no}L AS merge_no", outcome_expr), merge_no
    )
    return target.read().selectExpr(
        "id", *_VALUE_COLUMNS, f"if(merge_no = {merge_no}, outcome, 'kept') AS outcome"
    )


def audit_threads(postings: DataFrame, output: str) -> DataFrame:
    """Write the postings that fail referential integrity checks, and a count per problem."""
    findings = store(threads.audit_links(postings), f"{output}/findings")
    store(findings.groupBy("problem").count(), f"{output}/counts")
    return findings


def export_sorted(postings: DataFrame, output: str) -> DataFrame:
    """Write deduplicated postings sorted by descending score, tag and id, in file name order."""
    selected_df = postings.select("id", "posting_type", "score", "tag")
    sort_order = [desc("score"), asc_nulls_last("tag"), "id"]
    return store(rank_rows(selected_df, sort_order, copies="drop"), f"{output}/sorted")


def subject_report(
    postings: DataFrame, output: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Write a text report of the median best answer score, share and size of each subject."""
    scored_df = threads.select_scored_questions(
        threads.extract_question_features(postings, terms)
    )
    profile = store(
        profile_terms(build_score_histogram(scored_df), terms), f"{output}/subjects"
    )
    write_report(profile, f"{output}/report.txt", "Best answer scores by subject")
    return with_report_line(profile).select("term", "rank", "line")
