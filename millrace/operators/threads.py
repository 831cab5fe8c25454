"""Joins and aggregations over question and answer threads.

Answers can be heavily skewed toward a single question. Operators that return one row per question
therefore pre-aggregate answers before shuffling them by question id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    count,
    expr,
    greatest,
    lit,
    min_by,
    zeroifnull,
)

from millrace.defaults import TERMS
from millrace.functions.text import term_index
from millrace.operators.ordering import partitioned_prefix_scan
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import find_hot_keys, join_lookup, skew_join_both_sides
from millrace.plans.storage import store

IS_QUESTION = "posting_type = 1"
IS_ANSWER = "posting_type = 2"

PAGE_SIZE = 1000

_PAIR_COLUMNS = (
    "question_id",
    "answer_id",
    "question_score",
    "answer_score",
    "tag",
    "accepted_answer",
)
_PAGE_COLUMNS = (
    "question_id",
    "page_no",
    "question_score",
    "tag",
    "n_answers",
    "answers",
)


def questions(postings: DataFrame) -> DataFrame:
    """Select questions as ``question_id, question_score, tag, accepted_answer``."""
    return postings.filter(IS_QUESTION).selectExpr(
        "id AS question_id", "score AS question_score", "tag", "accepted_answer"
    )


def answers(postings: DataFrame) -> DataFrame:
    """Select answers with a non-null parent id as ``question_id, answer_id, answer_score``."""
    return postings.filter(f"{IS_ANSWER} AND parent_id IS NOT NULL").selectExpr(
        "parent_id AS question_id", "id AS answer_id", "score AS answer_score"
    )


def with_kind(postings: DataFrame) -> DataFrame:
    """Add ``kind``: ``question``, ``answer``, or ``reject`` for rows that are neither."""
    return postings.selectExpr(
        f"""CASE WHEN {IS_QUESTION} THEN 'question'
                 WHEN {IS_ANSWER} AND parent_id IS NOT NULL THEN 'answer'
                 ELSE 'reject' END AS kind""",
        "*",
    )


def join_questions_to_answers(
    questions_df: DataFrame, answers_df: DataFrame
) -> DataFrame:
    """Inner join questions to answers on ``question_id``, returning one row per matching pair."""
    return skew_join_both_sides(answers_df, questions_df, ["question_id"]).select(
        *_PAIR_COLUMNS
    )


def write_range_partitioned(
    answers_df: DataFrame, path: str, num_ranges: int = 4
) -> DataFrame:
    """Write answers in ordered, disjoint ``question_id`` ranges, one partition directory each.

    Every task writes its own sorted file to each directory. This avoids a shuffle, and neither a
    range nor a thread has to fit in a single task.
    """
    if num_ranges < 1:
        raise ValueError("there must be at least one range")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        answers_df.approxQuantile("question_id", quantiles, 0.05 / num_ranges)
        if quantiles
        else []
    )
    bound_checks = [f"int(question_id > {int(bound)})" for bound in sorted(set(bounds))]
    labeled_df = answers_df.selectExpr(
        "*", f"{' + '.join(['0', *bound_checks])} AS parent_range"
    )
    return store(
        labeled_df.sortWithinPartitions("parent_range", "question_id"),
        path,
        "parent_range",
    )


def summarize_answers(
    postings: DataFrame, *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Return each question with ``n_answers`` and aggregates over its deduplicated answers.

    With ``how="left"``, unanswered questions are kept with ``n_answers = 0`` and null aggregates.
    """
    summary = answers(postings).distinct().groupBy("question_id")
    summary = summary.agg(count("*").alias("n_answers"), *aggregates)
    joined = _deduplicate_questions(postings).join(summary, "question_id", how)
    return joined.withColumn("n_answers", zeroifnull("n_answers"))


def compute_best_scores(postings: DataFrame, min_score: int = 0) -> DataFrame:
    """Return each answered question with ``best_score``, its highest answer score.

    Scores below ``min_score`` are clamped to ``min_score``.
    """
    best_score = greatest(F.max("answer_score"), lit(min_score))
    return summarize_answers(postings, best_score.alias("best_score"))


def all_answers(postings: DataFrame, condition: Column, name: str) -> DataFrame:
    """Flag whether all answers to each question satisfy ``condition`` (true if unanswered)."""
    summary = summarize_answers(postings, bool_and(condition).alias(name), how="left")
    return summary.fillna({name: True})


def any_answer(postings: DataFrame, condition: Column, name: str) -> DataFrame:
    """Flag whether any answer to each question satisfies ``condition`` (false if unanswered)."""
    summary = summarize_answers(postings, bool_or(condition).alias(name), how="left")
    return summary.fillna({name: False})


def flag_outscored_accepted_answers(postings: DataFrame) -> DataFrame:
    """Flag questions where another answer scores higher than the accepted answer.

    Returns ``question_id, accepted_score, outscored``.
    """
    return (
        _summarize_thread_links(postings)
        .filter("is_question")
        .selectExpr(
            "question_id",
            "accepted_score",
            "(top_score > accepted_score) IS TRUE AS outscored",
        )
    )


def audit_links(postings: DataFrame) -> DataFrame:
    """Return ``id, problem`` for postings that a question-answer join would drop or mismatch."""
    bad_accepted = "accepts_one AND accepted_score IS NULL"
    has_problem = f"NOT is_question OR top_score IS NULL OR ({bad_accepted})"
    flagged_threads = checkpoint(_summarize_thread_links(postings).filter(has_problem))
    question_problems = flagged_threads.filter("is_question").selectExpr(
        "question_id AS id",
        f"""explode(array_compact(array(if(top_score IS NULL, 'unanswered', NULL),
                                        if({bad_accepted}, 'bad_accepted', NULL)))) AS problem""",
    )

    invalid_parents = flagged_threads.filter("NOT is_question").selectExpr(
        "question_id AS id"
    )
    existing_ids = join_lookup(
        postings.select("id"), invalid_parents, ["id"], "semi"
    ).distinct()
    invalid_parents = invalid_parents.join(
        existing_ids.selectExpr("id", "true AS present"), "id", "left"
    )
    parent_problems = invalid_parents.selectExpr(
        "id AS question_id",
        "if(present, 'parent_not_question', 'missing_parent') AS problem",
    )
    orphans = join_lookup(answers(postings), parent_problems, ["question_id"])

    rejected = with_kind(postings).filter("kind = 'reject'")
    rejected = rejected.selectExpr(
        "id", f"if({IS_ANSWER}, 'no_parent', 'unknown_type') AS problem"
    )
    return question_problems.union(
        rejected.union(orphans.select("answer_id", "problem")).distinct()
    )


def paginate_threads(postings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Nest each answered question's deduplicated answers into pages, ordered by ascending id."""
    answers_df = answers(postings).withColumnsRenamed(
        {"answer_id": "id", "answer_score": "score"}
    )
    questions_df = _deduplicate_questions(postings)
    hot_keys = find_hot_keys(answers_df, ["question_id"])
    if hot_keys is None:
        return _paginate_short_threads(answers_df, questions_df, page_size)
    (cold_answers, hot_answers), (cold_questions, hot_questions) = hot_keys.split(
        answers_df
    ), hot_keys.split(questions_df)
    return _paginate_short_threads(cold_answers, cold_questions, page_size).unionByName(
        _paginate_long_threads(hot_answers, hot_questions, page_size, hot_keys.few)
    )


def extract_question_features(
    postings: DataFrame, terms: Sequence[str] = TERMS, first_by: str = "id"
) -> DataFrame:
    """Compute ``question_id, term_index, top_score`` per question in one scan and one shuffle.

    ``term_index`` is null unless the tag exactly matches a term, and ``top_score`` is null for
    unanswered questions. If a question has conflicting rows, the tag is taken from the first row
    ordered by ``first_by``.
    """
    order_key = expr(f"if({IS_QUESTION}, {first_by}, NULL)")
    return (
        with_question_id(postings)
        .groupBy("question_id")
        .agg(
            expr(f"bool_or({IS_QUESTION}) AS is_question"),
            min_by(term_index("tag", terms), order_key).alias("term_index"),
            expr(f"max(score) FILTER (WHERE {IS_ANSWER}) AS top_score"),
        )
        .filter("is_question")
        .drop("is_question")
    )


def select_scored_questions(features: DataFrame, min_score: int = 0) -> DataFrame:
    """Select ``question_id, term_index, best_score`` for answered questions tagged with a term."""
    return features.filter(
        "term_index IS NOT NULL AND top_score IS NOT NULL"
    ).selectExpr(
        "question_id", "term_index", f"greatest(top_score, {min_score}) AS best_score"
    )


def with_question_id(postings: DataFrame) -> DataFrame:
    """Add the thread's ``question_id`` to questions and answers, dropping rows that have none."""
    id_expr = f"CASE WHEN {IS_QUESTION} THEN id WHEN {IS_ANSWER} THEN parent_id END AS question_id"
    return postings.selectExpr("*", id_expr).filter("question_id IS NOT NULL")


def _deduplicate_questions(postings: DataFrame) -> DataFrame:
    return questions(postings).dropDuplicates(["question_id"])


def _summarize_thread_links(postings: DataFrame) -> DataFrame:
    """Summarize each thread: whether its question exists and has an accepted answer, that answer's
    score if it belongs to the thread, and the highest answer score.

    Grouping each question with its accepted answer avoids both a join and a hot key.
    """
    return (
        with_question_id(postings)
        .groupBy(
            "question_id", expr(f"if({IS_QUESTION}, accepted_answer, id) AS answer_id")
        )
        .agg(
            expr(f"bool_or({IS_QUESTION}) AS named"),
            expr(f"max(score) FILTER (WHERE {IS_ANSWER}) AS score"),
        )
        .groupBy("question_id")
        .agg(
            expr("bool_or(named) AS is_question"),
            expr("bool_or(named AND answer_id IS NOT NULL) AS accepts_one"),
            expr("max(score) FILTER (WHERE named) AS accepted_score"),
            expr("max(score) AS top_score"),
        )
    )


def _paginate_short_threads(
    answers_df: DataFrame, questions_df: DataFrame, page_size: int
) -> DataFrame:
    threads = answers_df.groupBy("question_id").agg(
        expr("sort_array(collect_set(struct(id, score))) AS thread")
    )
    pages_expr = f"""transform(sequence(1, size(thread), {page_size}),
                          first -> slice(thread, first, {page_size}))"""
    return (
        questions_df.join(threads, "question_id")
        .selectExpr(
            "*",
            "bigint(size(thread)) AS n_answers",
            f"posexplode({pages_expr}) AS (page_no, answers)",
        )
        .select(*_PAGE_COLUMNS)
    )


def _paginate_long_threads(
    answers_df: DataFrame, questions_df: DataFrame, page_size: int, few_hot_keys: bool
) -> DataFrame:
    numbered = partitioned_prefix_scan(
        answers_df,
        ["id"],
        ["question_id"],
        "place",
        copies="drop",
        few_series=few_hot_keys,
    )
    counts = numbered.groupBy("question_id").agg(count("*").alias("n_answers"))
    pages = numbered.groupBy(
        "question_id", expr(f"int(place DIV {page_size}) AS page_no")
    ).agg(expr("sort_array(collect_list(struct(id, score))) AS answers"))
    return join_lookup(
        pages, questions_df.join(counts, "question_id"), ["question_id"]
    ).select(*_PAGE_COLUMNS)
