"""Deterministic selection of initial palette colours, as packed ARGB integers.

``stride`` takes evenly spaced pixels in (x, y) order, ``density`` favours dense regions of the RGB
cube, and ``lattice`` uses a regular grid independent of the image. Each strategy has an in-memory
implementation for a single image and a distributed one for DataFrames of pixels.
"""

from __future__ import annotations

from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, zeroifnull

from millrace.functions.colours import RGB, CHANNEL_SCALE, unpack
from millrace.functions.columns import constant
from millrace.operators.ordering import partitioned_prefix_scan
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import join_lookup
from millrace.sources.images import to_argb, to_rgba

SEEDING_STRATEGIES = ("stride", "density", "lattice")

# Density seeding bins each channel into cells of width 32/255, then allocates a fixed number of
# candidates per palette colour across the cells in proportion to their pixel counts.
_CELL_DIVISOR = 32 * CHANNEL_SCALE
_CELL_WEIGHTS = (64, 8, 1)
_CANDIDATES_PER_COLOUR = 3


def build_colour_lattice(colours: int) -> np.ndarray:
    """Select evenly spaced colours from the smallest regular RGB grid with enough points."""
    points_per_axis = next(side for side in count(1) if side**3 >= colours)
    levels = range(0, CHANNEL_SCALE, max(1, CHANNEL_SCALE // points_per_axis))
    return _downsample_candidates(
        to_argb(np.array(list(product(levels, levels, levels, [255])))), colours
    )


def select_image_seeds(argb: np.ndarray, strategy: str, colours: int) -> np.ndarray:
    """Select the initial colours for one in-memory image. Pixels must be in (x, y) order."""
    if strategy == "lattice":
        return build_colour_lattice(colours)
    if strategy == "stride":
        return argb[np.arange(colours) * (len(argb) // colours)]
    cells = (
        to_rgba(argb)[:, :3].astype(np.int32) * 255 // _CELL_DIVISOR
    ) @ _CELL_WEIGHTS
    pixel_counts = np.bincount(cells)
    quotas = _CANDIDATES_PER_COLOUR * colours * pixel_counts // len(argb)
    candidates = [
        argb[cells == cell][
            np.arange(quotas[cell]) * (pixel_counts[cell] // quotas[cell])
        ]
        for cell in np.flatnonzero(quotas)
    ]
    return _downsample_candidates(
        np.concatenate(candidates) if candidates else argb, colours
    )


def select_large_image_seeds(
    pixels: DataFrame, strategy: str, colours: int
) -> DataFrame:
    """Return ``image_id, strategy, seeds`` for images of any size.

    This is the distributed equivalent of :func:`select_image_seeds`. Pixel rows must be distinct.
    """
    strategy_col = lit(strategy).alias("strategy")
    if strategy == "lattice":
        seeds = constant(build_colour_lattice(colours).tolist(), "array<int>").alias(
            "seeds"
        )
        return (
            pixels.select("image_id").distinct().select("image_id", strategy_col, seeds)
        )

    compute_positions = (
        _compute_stride_positions
        if strategy == "stride"
        else _compute_density_positions
    )
    binned_pixels, seed_positions = compute_positions(pixels, colours)
    indexed_pixels = partitioned_prefix_scan(
        binned_pixels, ["cell", "x", "y"], ["image_id"], "place"
    )
    seed_pixels = join_lookup(indexed_pixels, seed_positions, ["image_id", "place"])
    seeds = expr("sort_array(collect_list(struct(cluster_id, argb))).argb AS seeds")
    return (
        seed_pixels.groupBy("image_id")
        .agg(seeds)
        .select("image_id", strategy_col, "seeds")
    )


def _compute_stride_positions(
    pixels: DataFrame, colours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pixels with a ``cell`` sort key, and each seed's sorted position (``place``)."""
    pixel_counts = _explode_cluster_ids(pixels.groupBy("image_id").count(), colours)
    position_sql = f"cluster_id * (count DIV {colours}) AS place"
    return pixels.withColumn("cell", lit(0)), pixel_counts.selectExpr(
        "image_id", "cluster_id", position_sql
    )


def _compute_density_positions(
    pixels: DataFrame, colours: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_compute_stride_positions`, but derive positions from per-cell counts alone."""
    channels = unpack("argb")
    cell = sum(
        weight * floor(channels[name] * 255 / _CELL_DIVISOR)
        for weight, name in zip(_CELL_WEIGHTS, RGB)
    )
    pixels = pixels.withColumn("cell", cell)
    cell_quotas = checkpoint(_compute_cell_quotas(pixels, colours))

    # If an image has no candidates, index all its pixels as a single cell.
    has_candidates = cell_quotas.selectExpr("image_id", "m > 0 AS by_cell").distinct()
    binned_pixels = join_lookup(pixels, has_candidates, ["image_id"])
    binned_pixels = binned_pixels.withColumn("cell", expr("if(by_cell, cell, 0)")).drop(
        "by_cell"
    )
    position_sql = f"if(m > 0, pixels_before + j * (count DIV quota), cluster_id * n DIV {colours})"
    seed_positions = (
        _explode_cluster_ids(cell_quotas, colours)
        .selectExpr("*", f"cluster_id * m DIV {colours} - quotas_before AS j")
        .filter("if(m > 0, j >= 0 AND j < quota, pixels_before = 0)")
        .selectExpr("image_id", "cluster_id", f"{position_sql} AS place")
    )
    return binned_pixels, seed_positions


def _explode_cluster_ids(df: DataFrame, colours: int) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {colours - 1})) AS cluster_id")


def _compute_cell_quotas(pixels: DataFrame, colours: int) -> DataFrame:
    """Compute the candidate quota of each colour cell (at most 512 cells per image).

    ``n`` and ``m`` hold the image's total pixel and candidate counts.
    """
    image_window = Window.partitionBy("image_id")
    preceding_window = image_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cells = (
        pixels.groupBy("image_id", "cell")
        .count()
        .withColumn("n", F.sum("count").over(image_window))
    )
    cells = cells.selectExpr(
        "*", f"{_CANDIDATES_PER_COLOUR * colours} * count DIV n AS quota"
    )
    return cells.withColumns(
        {
            "m": F.sum("quota").over(image_window),
            "quotas_before": zeroifnull(F.sum("quota").over(preceding_window)),
            "pixels_before": zeroifnull(F.sum("count").over(preceding_window)),
        }
    )


def _downsample_candidates(candidates: np.ndarray, colours: int) -> np.ndarray:
    return candidates[np.arange(colours) * len(candidates) // colours]
