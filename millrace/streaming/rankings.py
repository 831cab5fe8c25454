"""Streaming versions of the batch rankings and summaries, built on the same operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.defaults import KEYWORDS, TERMS
from millrace.operators import cohorts
from millrace.operators.ordering import rank_top_k
from millrace.operators.posts import retweet_rank_order, deduplicate_matching_posts
from millrace.operators.terms import count_mentions, rank_terms, with_mentions
from millrace.operators.threads import IS_ANSWER, IS_QUESTION, with_question_id
from millrace.plans.lineage import checkpoint
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.articles import parse_articles
from millrace.sources.feeds import parse_posts
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.wide_csv import Header, parse_rows
from millrace.streaming.job import (
    StreamJob,
    foreach_batch_idempotent,
    build_quarantine_writer,
    create_upsert_job,
)


def term_ranking(
    lines: DataFrame, output: str, *, terms: Sequence[str] = TERMS
) -> StreamJob:
    """Publish the term ranking after each batch of article dump lines."""
    parsed_df = parse_articles(lines)
    counts_df = count_mentions(with_mentions(get_valid_rows(parsed_df), terms), terms)
    schema = "term string, articles bigint, rank int"
    ranking_table = KeyedTable(lines.sparkSession, f"{output}/result", schema, ["term"])

    def write_ranking(totals_df: DataFrame, batch_id: int) -> None:
        ranking_table.replace(rank_terms(totals_df, terms), batch_id)

    writers = [
        foreach_batch_idempotent(
            counts_df, "complete", output, ranking_table, write_ranking
        ),
        build_quarantine_writer(parsed_df, output),
    ]
    return StreamJob(writers, ranking_table.read)


def best_answer_scores(postings: DataFrame, output: str) -> StreamJob:
    """Maintain each answered question's best answer score, regardless of arrival order.

    A single aggregation by thread keeps one state row per question, whereas a stream-stream join
    would have to retain every answer indefinitely.
    """
    threads = with_question_id(postings).groupBy("question_id")
    threads = threads.agg(
        expr(f"bool_or({IS_QUESTION}) AS asked"),
        expr(f"max(if({IS_QUESTION}, tag, NULL)) AS tag"),
        expr(f"max(if({IS_ANSWER}, greatest(score, 0), NULL)) AS best_score"),
    )
    answered_df = threads.filter("asked AND best_score IS NOT NULL").drop("asked")
    return create_upsert_job(answered_df, ["question_id"], output)


def trending_posts(
    pages: DataFrame, output: str, *, keywords: Sequence[str] = KEYWORDS, top: int = 100
) -> StreamJob:
    """Publish the most retweeted distinct posts that contain a keyword after each batch of pages.

    A late page can lower a post's count, which is the only way an unchanged post can enter the
    top k. The full table of deduplicated posts is therefore ranked only after a batch that lowers
    the count of a top-k post.
    """
    parsed_df = parse_posts(pages)
    schema = "text string, feed string, retweets int"
    posts_table = KeyedTable(pages.sparkSession, f"{output}/winners", schema, ["text"])
    ranking_table = KeyedTable(
        pages.sparkSession, f"{output}/result", f"{schema}, rank int", ["text"]
    )

    def write_ranking(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(updates_df)
        previous_top_df = ranking_table.read().drop("rank")
        posts_table.upsert(updates_df)
        previous_counts_df = broadcast(
            previous_top_df.selectExpr("text", "retweets AS earlier")
        )
        if (
            updates_df.join(previous_counts_df, "text")
            .filter("retweets < earlier")
            .isEmpty()
        ):
            candidates_df = updates_df[previous_top_df.columns].union(
                previous_top_df.join(updates_df, "text", "anti")
            )
        else:
            candidates_df = posts_table.read()
        ranking_table.replace(
            rank_top_k(candidates_df, retweet_rank_order(), top), batch_id
        )

    posts_df = deduplicate_matching_posts(get_valid_rows(parsed_df), keywords)
    writers = [
        foreach_batch_idempotent(
            posts_df, "update", output, ranking_table, write_ranking
        ),
        build_quarantine_writer(parsed_df, output),
    ]
    return StreamJob(writers, ranking_table.read)


def cohort_means(lines: DataFrame, output: str, *, header: Header) -> StreamJob:
    """Publish the cohort means after each batch of CSV lines."""
    parsed_df = parse_rows(lines, header)
    respondents_df = cohorts.filter_employable(
        cohorts.describe_respondents(get_valid_rows(parsed_df), header)
    )
    schema = cohorts.COHORT_SCHEMA.toNullable().toDDL()
    means_table = KeyedTable(
        lines.sparkSession, f"{output}/result", schema, list(cohorts.LABEL_RULES)
    )
    writer = foreach_batch_idempotent(
        cohorts.cohort_means(respondents_df),
        "complete",
        output,
        means_table,
        means_table.replace,
    )
    writers = [writer, build_quarantine_writer(parsed_df.drop("cells"), output)]
    return StreamJob(writers, means_table.read)
