"""Tests for advancing snapshots in the N-body gravity simulation."""

import json
from pathlib import Path

import numpy as np

from millrace.jobs.motion import advance_snapshots
from millrace.queries import spatial, spatial_sql
from tests.support import assert_same_rows, table

EXACT_GRAVITY_SQL = """
WITH counted AS (FROM bodies WHERE isfinite(mass + x + y + xspeed + yspeed) AND mass >= 0),
pairs AS (
    SELECT a.body_id, b.x - a.x AS dx, b.y - a.y AS dy, sqrt(dx * dx + dy * dy) AS d,
           if(d > 1, 100 * b.mass / d ** 3, 0) AS pull
    FROM counted a JOIN counted b USING (snapshot_id))
SELECT body_id, [sum(pull * dx), sum(pull * dy), sum(pull * d)] FROM pairs GROUP BY 1
"""


def test_accelerations_approximate_exact_pairwise_sum(tables):
    actual = tables.run(spatial.snapshot_step_job).collect()
    exact = dict(tables.sql(EXACT_GRAVITY_SQL))
    inliers = tables.sql(spatial_sql.REMAINING_BODIES)
    assert sorted(row.body_id for row in actual) == sorted(row[0] for row in inliers)
    for row in actual:
        xaccel, yaccel, magnitude_sum = exact[row.body_id]
        assert (
            np.hypot(row.xaccel - xaccel, row.yaccel - yaccel) <= 0.05 * magnitude_sum
        )


def test_advances_two_bodies_by_two_steps(spark, output):
    bodies = [(1, 1, 1.0, 0.0, 0.0, 0.0, 0.0), (2, 1, 0.0, 10.0, 0.0, 0.0, 0.0)]
    result_df = advance_snapshots(
        table(spark, "bodies", bodies), output, steps=2, time_step=1.0
    )
    actual = result_df.select("body_id", "x", "xspeed", "xaccel").collect()
    assert_same_rows(actual, [(1, 0.0, 0.0, 0.0), (2, 9.0, -2.0, -1.0)])
    timings = json.loads(Path(output, "seconds.json").read_text())
    assert list(timings) == ["outliers", "forces", "moving"]
