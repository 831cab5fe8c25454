"""K-means clustering of questions by term and best answer score.

Each question is represented by the integer vector ``(spread * term_index, best_score)``. Identical
vectors are pre-aggregated into a histogram, which is used for both training and reporting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from millrace.defaults import TERMS
from millrace.functions.text import term_array
from millrace.operators import kmeans
from millrace.operators.lloyd import StoppingCriteria
from millrace.operators.ordering import rank_top_k, compute_weighted_medians
from millrace.operators.sampling import sample_exact, sample_per_group
from millrace.plans.lineage import checkpoint
from millrace.plans.storage import read_text, write_text

# Clustering defaults: the distance between adjacent terms, the spread below which clusters mix
# terms, the number of clusters, the stopping criteria, and the scores of the fixed initial centres.
DEFAULT_TERM_SPREAD = 50_000
TERM_MIXING_THRESHOLD = 500
DEFAULT_NUM_CLUSTERS = 45
DEFAULT_STOPPING_CRITERIA = StoppingCriteria(shift_below=20.0, max_iterations=120)
INITIAL_CENTRE_SCORES = (0, 10, 100)


@dataclass(frozen=True)
class QuestionModel:
    """Fitted cluster centres and the feature parameters needed to assign new questions."""

    centres: np.ndarray
    terms: Sequence[str] = TERMS
    spread: int = DEFAULT_TERM_SPREAD

    def assign(self, questions: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``squared_distance`` to rows of ``term_index, best_score``."""
        return kmeans.with_nearest_centre(
            questions, self.centres, question_vector(self.spread)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        content = {
            "centres": self.centres.tolist(),
            "terms": self.terms,
            "spread": self.spread,
        }
        write_text(spark, path, json.dumps(content) + "\n")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuestionModel:
        content = json.loads(read_text(spark, path))
        centres = np.array(content["centres"], np.int64).reshape(-1, 2)
        return cls(centres, tuple(content["terms"]), content["spread"])


def question_vector(spread: int = DEFAULT_TERM_SPREAD) -> Column:
    """Build the feature vector column from ``term_index`` and ``best_score``."""
    if spread < 1:
        raise ValueError("without a positive spread, terms cannot be told apart")
    return expr(f"array({spread}L * term_index, bigint(best_score))")


def term_name(terms: Sequence[str] = TERMS) -> Column:
    """Look up the ``term`` for each row's ``term_index``."""
    return term_array(terms)[col("term_index")].alias("term")


def build_score_histogram(
    questions: DataFrame, spread: int = DEFAULT_TERM_SPREAD
) -> DataFrame:
    """Count questions per feature vector, returning ``term_index, best_score, weight, vector``."""
    histogram = questions.groupBy("term_index", "best_score").agg(
        count("*").alias("weight")
    )
    return checkpoint(histogram.withColumn("vector", question_vector(spread)))


def init_grid_centres(
    term_positions: Sequence[int], scores: Sequence[int] = INITIAL_CENTRE_SCORES
) -> np.ndarray:
    """Create an initial centre for each combination of term-axis position and score."""
    return np.array(
        [(pos, score) for pos in term_positions for score in scores], np.int64
    )


def init_random_centres(
    questions: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    terms: Sequence[str] = TERMS,
    spread: int = DEFAULT_TERM_SPREAD,
    seed: int = 42,
    strict: bool = False,
) -> np.ndarray:
    """Sample questions as centres, stratified equally by term unless ``spread`` lets terms mix."""
    keys = ["question_id"]
    if spread < TERM_MIXING_THRESHOLD:
        sampled = sample_exact(questions, keys, num_clusters, seed)
    else:
        term_ids = range(len(terms))
        sampled = sample_per_group(
            questions, keys, "term_index", term_ids, num_clusters, seed, strict
        )
    vectors = sampled.withColumn("vector", question_vector(spread))
    return kmeans.collect_centres(vectors, "term_index", 2).astype(np.int64)


def profile_clusters(
    histogram: DataFrame, model: QuestionModel, integer_percent: bool = False
) -> DataFrame:
    """Return each non-empty cluster's dominant ``term``, its ``percent``, size and median score.

    Medians are exact, and ``rank`` orders the clusters by ascending median. ``integer_percent``
    floors the ratio before scaling it, giving 100 for a single-term cluster and 0 for a mixed one.
    """
    int_ratio_sql = "(array_max(per_term) DIV questions)"
    percent_sql = f"100D * {int_ratio_sql if integer_percent else 'array_max(per_term) / questions'}"
    assigned = checkpoint(model.assign(histogram))
    count_exprs = (
        f"sum(if(term_index = {i}, weight, 0))" for i in range(len(model.terms))
    )
    clusters = _summarize_groups(
        assigned, "cluster_id", f"array({', '.join(count_exprs)}) AS per_term"
    )
    dominant_index = expr("int(array_position(per_term, array_max(per_term))) - 1")
    profile = clusters.withColumn("term_index", dominant_index).select(
        "cluster_id",
        term_name(model.terms),
        expr(f"{percent_sql} AS percent"),
        "questions",
        "median_score",
    )
    return rank_top_k(profile, ["median_score", "cluster_id"], len(model.centres))


def profile_terms(histogram: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Rank terms by exact median score, with their question count and ``percent`` of the total."""
    ranked = rank_top_k(
        _summarize_groups(histogram, "term_index"),
        ["median_score", "term_index"],
        len(terms),
    )
    percent = expr("100D * questions") / F.sum("questions").over(Window.partitionBy())
    return ranked.select(
        term_name(terms), percent.alias("percent"), "questions", "median_score", "rank"
    )


def approximate_medians(
    questions: DataFrame, terms: Sequence[str] = TERMS, rank_error: float = 0.001
) -> DataFrame:
    """Return each term's exact question count and its median score to within ``rank_error``."""
    median = percentile_approx("best_score", 0.5, round(1 / rank_error)).alias(
        "median_score"
    )
    term_stats = questions.groupBy("term_index").agg(
        count("*").alias("questions"), median
    )
    return term_stats.select(term_name(terms), "questions", "median_score")


def _summarize_groups(
    histogram: DataFrame, group_col: str, *extra_aggs: str
) -> DataFrame:
    totals = histogram.groupBy(group_col).agg(
        expr("sum(weight) AS questions"), *map(expr, extra_aggs)
    )
    medians = compute_weighted_medians(histogram, [group_col], "best_score")
    return totals.join(
        medians.selectExpr(group_col, "bigint(median) AS median_score"), group_col
    )
