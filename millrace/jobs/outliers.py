"""Outlier removal for bodies that are escaping from their snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.spatial import (
    GRID_SIDE,
    EscapeCriteria,
    validate_bodies,
    flag_outliers,
)
from millrace.plans.storage import store, store_apart
from millrace.sources.quarantine import get_valid_rows, get_invalid_rows


def remove_outliers(
    bodies: DataFrame,
    output: str,
    *,
    grid_side: int = GRID_SIDE,
    distance: float = EscapeCriteria.distance,
    speed: float = EscapeCriteria.speed,
) -> DataFrame:
    """Store the remaining bodies in ``bodies/outlier=false``, and the removed ones beside them."""
    validated = validate_bodies(bodies)
    store(get_invalid_rows(validated), f"{output}/quarantine")
    flagged = flag_outliers(
        get_valid_rows(validated), grid_side, EscapeCriteria(distance, speed)
    )
    return store_apart(flagged, f"{output}/bodies", "outlier")
