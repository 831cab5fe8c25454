"""Spatial queries over snapshots of moving point masses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.motion import advance_snapshots
from millrace.jobs.outliers import remove_outliers
from millrace.operators import spatial
from millrace.plans.storage import make_scratch_path
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.tables import read_table


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box, size and centre of each snapshot."""
    summaries = spatial.summarize_snapshots(_read_bodies(spark, data_dir))
    return summaries.drop("total_mass", "mass_x", "mass_y")


def grid_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate body count and total mass by snapshot and grid cell."""
    return spatial.aggregate_grid_cells(_read_bodies(spark, data_dir))


def quad_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each snapshot into a quadtree of counts, masses and centres of mass."""
    return spatial.rollup_quadtree(_read_bodies(spark, data_dir))


def drop_spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the outliers (escaping bodies) in each snapshot."""
    bodies = _read_bodies(spark, data_dir)
    return spatial.flag_outliers(bodies).filter("NOT outlier").select(*bodies.columns)


def snapshot_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier job and return each body's grid cell and outlier flag."""
    flagged_bodies = remove_outliers(
        read_table(spark, data_dir, "bodies"), make_scratch_path(spark, "bodies")
    )
    return flagged_bodies.select(
        "body_id", "snapshot_id", "cell_x", "cell_y", "outlier"
    )


def snapshot_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored bodies by one N-body simulation step, dropping escaping bodies."""
    return advance_snapshots(
        read_table(spark, data_dir, "bodies"), make_scratch_path(spark, "step")
    )


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(
        spatial.validate_bodies(read_table(spark, data_dir, "bodies"))
    )
