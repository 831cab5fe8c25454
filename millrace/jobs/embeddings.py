"""K-means clustering of high-dimensional embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.numbers import is_valid_vector
from millrace.operators import kmeans
from millrace.operators.lloyd import StoppingCriteria
from millrace.plans.storage import store

DIMENSIONS = 64
CLUSTERS = 32
CONVERGENCE_TOLERANCE = 0.01


def filter_valid_vectors(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Keep rows with a finite ``embedding`` of the expected size, as a ``vector`` of doubles."""
    valid_df = embeddings.filter(is_valid_vector("embedding", dimensions))
    return valid_df.selectExpr(
        "* EXCEPT (embedding)", "CAST(embedding AS array<double>) AS vector"
    )


def cluster_embeddings(
    embeddings: DataFrame,
    output: str,
    *,
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    shift_below: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Run k-means to convergence from evenly spaced seed vectors; write the centres and labels."""
    points = filter_valid_vectors(embeddings, dimensions)
    initial_centres = kmeans.stride_centres(points, "vec_id", clusters, dimensions)
    model = kmeans.fit(points, initial_centres, StoppingCriteria(shift_below))
    store(kmeans.model_to_df(embeddings.sparkSession, model), f"{output}/centres")
    labelled = kmeans.with_nearest_centre(points, model.centres).selectExpr(
        "vec_id", "cluster_id", "squared_distance", f"{model.iterations} AS rounds"
    )
    return store(labelled, f"{output}/labels")
