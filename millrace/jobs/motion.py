"""N-body simulation over snapshots of point masses."""

from __future__ import annotations

import json
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from millrace.operators.gravity import compute_accelerations
from millrace.operators.spatial import MEASURE_COLUMNS, validate_bodies, flag_outliers
from millrace.plans.storage import store, write_text
from millrace.plans.workspace import Workspace
from millrace.sources.quarantine import get_valid_rows, get_invalid_rows


def advance_snapshots(
    bodies: DataFrame, output: str, *, steps: int = 1, time_step: float = 0.01
) -> DataFrame:
    """Run a gravitational N-body simulation and write the bodies that are not escaping.

    An escaping body still exerts force during the step that removes it. Integration is explicit
    Euler: positions use the previous velocities, and velocities use the accelerations at the
    previous positions.
    """
    if steps < 1:
        raise ValueError("there must be at least one step")
    spark = bodies.sparkSession
    phase_seconds = Counter()

    @contextmanager
    def time_phase(name: str) -> Iterator[None]:
        start = time.perf_counter()
        yield
        phase_seconds[name] += time.perf_counter() - start

    store(get_invalid_rows(validate_bodies(bodies)), f"{output}/quarantine")
    with Workspace(spark, "motion") as workspace:
        for _ in range(steps):
            with time_phase("outliers"):
                valid_df = get_valid_rows(
                    validate_bodies(
                        bodies.select("body_id", "snapshot_id", *MEASURE_COLUMNS)
                    )
                )
                flagged = workspace.save(
                    flag_outliers(valid_df).drop("cell_x", "cell_y")
                )
            with time_phase("forces"):
                with_accel = flagged.filter("NOT outlier").join(
                    compute_accelerations(flagged, workspace), "body_id"
                )
            bodies = with_accel.selectExpr(
                "body_id",
                "snapshot_id",
                "mass",
                *(f"{axis} + {time_step}D * {axis}speed AS {axis}" for axis in "xy"),
                *(
                    f"{axis}speed + {time_step}D * {axis}accel AS {axis}speed"
                    for axis in "xy"
                ),
                "xaccel",
                "yaccel",
            )
        with time_phase("moving"):
            result = store(bodies, f"{output}/bodies")
    write_text(spark, f"{output}/seconds.json", json.dumps(phase_seconds))
    return result
