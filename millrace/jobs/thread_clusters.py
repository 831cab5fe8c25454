"""Jobs that cluster questions by subject and best answer score."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from millrace.defaults import TERMS
from millrace.errors import InputError
from millrace.functions.columns import constant
from millrace.jobs.ingest import load_postings
from millrace.operators import kmeans
from millrace.operators.lloyd import KMeansModel
from millrace.operators.question_clusters import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_TERM_SPREAD,
    DEFAULT_STOPPING_CRITERIA,
    QuestionModel,
    init_grid_centres,
    profile_clusters,
    init_random_centres,
    build_score_histogram,
    term_name,
)
from millrace.operators.sampling import sample_fraction
from millrace.operators.threads import (
    IS_ANSWER,
    with_question_id,
    extract_question_features,
    select_scored_questions,
)
from millrace.plans.lineage import checkpoint
from millrace.plans.storage import store
from millrace.sinks.report import write_report


def cluster_threads(
    lines: DataFrame,
    output: str,
    *,
    terms: Sequence[str] = TERMS,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    spread: int = DEFAULT_TERM_SPREAD,
    seed: int = 42,
    expected_vectors: int | None = None,
    integer_percent: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run randomly initialised k-means on a raw export's questions and profile each cluster.

    A rerun with the same input and output resumes from the last completed iteration.
    """
    postings = load_postings(lines, output, strict=strict)
    features = checkpoint(
        extract_question_features(postings, terms, first_by="line_no")
    )
    if strict:
        for row in features.filter("term_index IS NULL AND top_score IS NOT NULL").take(
            1
        ):
            raise InputError(f"question {row.question_id} has an unknown tag")
        for row in postings.filter(f"{IS_ANSWER} AND parent_id IS NULL").take(1):
            raise InputError(f"answer {row.id} has no parent")
    scored_df = select_scored_questions(features)
    if (
        expected_vectors is not None
        and (num_vectors := scored_df.count()) != expected_vectors
    ):
        raise InputError(f"expected {expected_vectors} vectors, found {num_vectors}")

    initial_centres = init_random_centres(
        scored_df, clusters, terms, spread, seed, strict
    )
    model, profile = _fit_and_report(
        scored_df, initial_centres, output, terms, spread, integer_percent
    )
    centres = kmeans.model_to_df(lines.sparkSession, model)
    summary_df = centres.join(profile, "cluster_id", "left").selectExpr(
        "cluster_id",
        "centre",
        "previous_centre",
        "rounds",
        "n_points AS questions",
        "term",
        "percent",
        "median_score",
    )
    return store(summary_df, f"{output}/clusters")


def cluster_thread_sample(
    lines: DataFrame,
    output: str,
    *,
    terms: Sequence[str] = TERMS,
    fraction: float = 0.1,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    spread: int = 1,
    seed: int = 42,
    strict: bool = False,
) -> DataFrame:
    """Cluster a sample of whole threads with a small term spread; label each sampled question."""
    postings = with_question_id(load_postings(lines, output, strict=strict))
    sampled_df = sample_fraction(postings, ["question_id"], fraction, seed).drop(
        "question_id"
    )
    scored_df = checkpoint(
        select_scored_questions(extract_question_features(sampled_df, terms, "line_no"))
    )
    initial_centres = init_random_centres(scored_df, clusters, terms, spread, seed + 1)
    model, _ = _fit_and_report(scored_df, initial_centres, output, terms, spread)

    assigned_df = QuestionModel(model.centres, terms, spread).assign(scored_df)
    centres = constant(model.centres.tolist(), "array<array<bigint>>")
    labelled_df = assigned_df.withColumn(
        "centre", centres[assigned_df.cluster_id]
    ).selectExpr(
        "question_id",
        f"term_index * {spread} AS x",
        "best_score AS y",
        "cluster_id",
        "centre[0] AS centre_x",
        "centre[1] AS centre_y",
    )
    return store(labelled_df, f"{output}/questions")


def train_model(
    postings: DataFrame,
    output: str,
    *,
    terms: Sequence[str] = TERMS,
    spread: int = DEFAULT_TERM_SPREAD,
) -> DataFrame:
    """Fit three clusters per term to the postings from fixed initial centres, and save the model.

    A rerun with the same input and output resumes from the last completed iteration.
    """
    histogram = build_score_histogram(
        select_scored_questions(extract_question_features(postings, terms)), spread
    )
    initial_centres = init_grid_centres(range(0, spread * len(terms), spread))
    model = kmeans.fit_histogram(
        histogram, initial_centres, DEFAULT_STOPPING_CRITERIA, f"{output}/iterations"
    )
    QuestionModel(model.centres, terms, spread).save(
        postings.sparkSession, f"{output}/model.json"
    )
    return kmeans.model_to_df(postings.sparkSession, model)


def score_export(
    lines: DataFrame, output: str, *, model: str, strict: bool = False
) -> DataFrame:
    """Assign the questions in a raw export to clusters using a saved ``model.json``."""
    question_model = QuestionModel.load(lines.sparkSession, model)
    postings = load_postings(lines, output, strict=strict)
    features = extract_question_features(
        postings, question_model.terms, first_by="line_no"
    )
    assigned_df = question_model.assign(select_scored_questions(features)).select(
        "question_id",
        term_name(question_model.terms),
        "best_score",
        "cluster_id",
        "squared_distance",
    )
    return store(assigned_df, f"{output}/questions")


def _fit_and_report(
    scored_df: DataFrame,
    initial_centres: np.ndarray,
    output: str,
    terms: Sequence[str],
    spread: int,
    integer_percent: bool = False,
) -> tuple[KMeansModel, DataFrame]:
    histogram = build_score_histogram(scored_df, spread)
    model = kmeans.fit_histogram(
        histogram, initial_centres, DEFAULT_STOPPING_CRITERIA, f"{output}/iterations"
    )
    question_model = QuestionModel(model.centres, terms, spread)
    profile = checkpoint(profile_clusters(histogram, question_model, integer_percent))
    write_report(profile, f"{output}/report.txt", "Best answer scores by cluster")
    return model, profile
