"""K-means clustering queries for questions and embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, sqrt, zeroifnull

from millrace.functions.numbers import squared_distance
from millrace.jobs import embeddings
from millrace.jobs import thread_clusters as jobs
from millrace.operators import kmeans, question_clusters
from millrace.operators.lloyd import StoppingCriteria
from millrace.operators.question_clusters import QuestionModel
from millrace.operators.threads import (
    extract_question_features,
    select_scored_questions,
)
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import join_lookup
from millrace.plans.storage import make_scratch_path
from millrace.queries.threads import read_export_lines, read_stored_postings
from millrace.sources.tables import read_table

# Midpoint indices of the three groups of five consecutive terms used to profile questions.
PROFILE_TERM_POSITIONS = (2, 7, 12)


def category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each answered question tagged with a term."""
    vector = question_clusters.question_vector().alias("vector")
    return _read_scored_questions(spark, data_dir).select("question_id", vector)


def approx_median_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median best-answer score per term using a quantile sketch."""
    return question_clusters.approximate_medians(
        _read_scored_questions(spark, data_dir)
    )


def kmeans_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit integer k-means on stored questions with fixed initialization and return the centres."""
    centres_df = jobs.train_model(
        read_stored_postings(spark, data_dir), make_scratch_path(spark, "model")
    )
    return centres_df.selectExpr(
        "cluster_id",
        "centre[0] AS centre_x",
        "centre[1] AS centre_y",
        "n_points AS questions",
        "rounds",
        "last_shift",
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question cluster's dominant term, size and median score for nine fixed centres."""
    model = QuestionModel(
        question_clusters.init_grid_centres(PROFILE_TERM_POSITIONS), spread=1
    )
    histogram = question_clusters.build_score_histogram(
        _read_scored_questions(spark, data_dir), model.spread
    )
    return question_clusters.profile_clusters(histogram, model)


def thread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored questions with random initialization and profile the clusters."""
    scored_df = checkpoint(_read_scored_questions(spark, data_dir))
    histogram = question_clusters.build_score_histogram(scored_df)
    initial_centres = question_clusters.init_random_centres(scored_df)
    model = kmeans.fit_histogram(
        histogram, initial_centres, question_clusters.DEFAULT_STOPPING_CRITERIA
    )
    return question_clusters.profile_clusters(histogram, QuestionModel(model.centres))


def score_new_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored questions, then assign the export's questions to clusters."""
    output_path = make_scratch_path(spark, "scored")
    jobs.train_model(read_stored_postings(spark, data_dir), output_path)
    return jobs.score_export(
        read_export_lines(spark, data_dir),
        output_path,
        model=f"{output_path}/model.json",
    )


def thread_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from raw posting lines to cluster profiles."""
    return jobs.cluster_threads(
        read_export_lines(spark, data_dir), make_scratch_path(spark, "clusters")
    )


def thread_clusters_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on a 10% sample of threads, allowing clusters to span terms."""
    output_path = make_scratch_path(spark, "clusters")
    return jobs.cluster_thread_sample(read_export_lines(spark, data_dir), output_path)


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's distance to the first with the same label; null if unlabelled."""
    points_df = _read_embeddings(spark, data_dir)
    first_vectors_df = points_df.groupBy("label").agg(
        min_by("vector", "vec_id").alias("first")
    )
    squared_distance_col = squared_distance("vector", "first").alias("squared_distance")
    distances_df = join_lookup(points_df, first_vectors_df, ["label"], "left").select(
        "vec_id", "label", squared_distance_col
    )
    return distances_df.withColumn("distance", sqrt("squared_distance"))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to its nearest centre, using evenly spaced embeddings as centres."""
    points_df, centres = _read_embeddings_and_initial_centres(spark, data_dir)
    return kmeans.with_nearest_centre(points_df, centres).selectExpr(
        "vec_id", "cluster_id", "squared_distance", "sqrt(squared_distance) AS distance"
    )


def update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each initial centre once to the mean of its assigned embeddings."""
    return _run_one_iteration(spark, data_dir).select("cluster_id", "centre")


def centre_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total squared centre shift after one iteration and check for convergence."""
    shift = zeroifnull(F.sum(squared_distance("centre", "previous_centre"))).alias(
        "shift"
    )
    shift_df = _run_one_iteration(spark, data_dir).agg(shift)
    return shift_df.withColumn(
        "converged", col("shift") < embeddings.CONVERGENCE_TOLERANCE
    )


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence and return each embedding's cluster assignment."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return embeddings.cluster_embeddings(
        embeddings_df, make_scratch_path(spark, "clusters")
    )


def _read_scored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_scored_questions(
        extract_question_features(read_stored_postings(spark, data_dir))
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return embeddings.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))


def _read_embeddings_and_initial_centres(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, np.ndarray]:
    points_df = _read_embeddings(spark, data_dir)
    initial_centres = kmeans.stride_centres(
        points_df, "vec_id", embeddings.CLUSTERS, embeddings.DIMENSIONS
    )
    return points_df, initial_centres


def _run_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    points_df, initial_centres = _read_embeddings_and_initial_centres(spark, data_dir)
    return kmeans.model_to_df(
        spark,
        kmeans.fit(points_df, initial_centres, StoppingCriteria(max_iterations=1)),
    )
