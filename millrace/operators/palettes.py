"""Fit per-image or shared colour palettes with k-means.

Small images are shuffled once and each is fitted within a single task. Images too large for one
task stay distributed: their seed colours are selected using distributed row numbering, and their
iterations share passes over the pixels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from millrace.functions.colours import RGB, CHANNEL_SCALE, normalize_channels
from millrace.functions.columns import constant
from millrace.operators import kmeans, lloyd
from millrace.operators.lloyd import KMeansModel, StoppingCriteria
from millrace.operators.raster import TILES_SCHEMA, Tiling, recolour_cells
from millrace.operators.seeding import (
    SEEDING_STRATEGIES,
    build_colour_lattice,
    select_image_seeds,
    select_large_image_seeds,
)
from millrace.plans import limits
from millrace.plans.batches import map_groups, map_rows, create_small_dataframe
from millrace.plans.lineage import checkpoint, stage_as_parquet
from millrace.plans.partitions import spread
from millrace.plans.skew import find_hot_keys, join_lookup
from millrace.plans.storage import make_scratch_path
from millrace.sources.images import to_argb, to_rgba, explode_pixels

DEFAULT_NUM_COLOURS = 32

_SEEDS_SCHEMA = "image_id bigint, strategy string, seeds array<int>"
_PALETTES_SCHEMA = "image_id bigint, centres array<double>, rounds int, snr double"


@dataclass(frozen=True)
class PaletteSpec:
    """Palette size, seeding strategy and stopping criteria."""

    colours: int = DEFAULT_NUM_COLOURS
    seeding: str = "density"
    rule: StoppingCriteria = StoppingCriteria(shift_below=0.001)

    def __post_init__(self) -> None:
        if self.colours < 1 or self.seeding not in SEEDING_STRATEGIES:
            raise ValueError(
                f"a palette needs a colour and one of the seedings {SEEDING_STRATEGIES}"
            )


def select_seed_colours(
    pixels: DataFrame, num_colours: int = DEFAULT_NUM_COLOURS
) -> DataFrame:
    """Return seed colours per image and strategy as ``image_id, strategy, cluster_id, argb``."""

    def seed_small_image(image_id: int, argb: np.ndarray) -> list[tuple]:
        return [
            (image_id, strategy, select_image_seeds(argb, strategy, num_colours))
            for strategy in SEEDING_STRATEGIES
        ]

    small_df, large_df = _split_by_image_size(pixels)
    seeds = _apply_per_image(small_df, seed_small_image, _SEEDS_SCHEMA)
    for strategy in SEEDING_STRATEGIES if large_df is not None else ():
        seeds = seeds.unionByName(
            select_large_image_seeds(large_df, strategy, num_colours)
        )
    return seeds.selectExpr(
        "image_id", "strategy", "posexplode(seeds) AS (cluster_id, argb)"
    )


def fit_palettes(pixels: DataFrame, spec: PaletteSpec = PaletteSpec()) -> DataFrame:
    """Fit one palette per image and return ``image_id, centres, rounds, snr``.

    ``centres`` is a flat array of each colour's red, green and blue values.
    """

    def fit_small_image(image_id: int, argb: np.ndarray) -> list[tuple]:
        return [_to_palette_row(image_id, _fit_palette_locally(argb, spec))]

    small_df, large_df = _split_by_image_size(pixels)
    palettes = _apply_per_image(small_df, fit_small_image, _PALETTES_SCHEMA)
    return (
        palettes
        if large_df is None
        else palettes.unionByName(_fit_palettes_distributed(large_df, spec))
    )


def fit_palettes_from_strips(
    strips: DataFrame, spec: PaletteSpec = PaletteSpec()
) -> DataFrame:
    """Like :func:`fit_palettes`, for decoded image strips, which stay packed during the shuffle."""

    def fit_small_images(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (image_id, width), image_strips in groupby(rows, lambda strip: strip[:2]):
            argb = np.concatenate([band for *_, band in image_strips]).reshape(
                -1, width
            )
            yield _to_palette_row(image_id, _fit_palette_locally(argb.T.ravel(), spec))

    is_large = col("width").cast("long") * col("height") > limits.MAX_KEY_ROWS.of(
        strips
    )
    small_df = spread(strips.filter(~is_large), "image_id").sortWithinPartitions(
        "image_id", "top"
    )
    palettes = map_rows(
        small_df.select("image_id", "width", "band"), fit_small_images, _PALETTES_SCHEMA
    )
    large_df = strips.filter(is_large)
    if not large_df.count():
        return palettes
    pixels = explode_pixels(checkpoint(spread(large_df, "image_id", "top")))
    return palettes.unionByName(
        _fit_palettes_distributed(pixels.select("image_id", "x", "y", "argb"), spec)
    )


def explode_palettes(palettes: DataFrame) -> DataFrame:
    """Explode ``centres`` into one row per colour, with ``cluster_id, red, green, blue``."""
    cluster_id_expr = "explode(sequence(0, int(size(centres) / 3) - 1)) AS cluster_id"
    exploded_df = palettes.selectExpr("*", cluster_id_expr)
    channel_exprs = (
        f"centres[3 * cluster_id + {axis}] AS {name}" for axis, name in enumerate(RGB)
    )
    return exploded_df.selectExpr(
        "image_id", "cluster_id", *channel_exprs, "rounds", "snr"
    )


def quantize_per_image(pixels: DataFrame, palettes: DataFrame) -> DataFrame:
    """Map each distinct pixel to the nearest colour in its image's palette."""

    def quantize_tiles(tiles: Iterable[tuple]) -> Iterator[tuple]:
        for *tile, cells, centres in tiles:
            yield *tile, recolour_cells(
                cells, _quantize_colours(cells, centres.reshape(-1, 3))
            )

    tiling = Tiling()
    tiles = join_lookup(
        tiling.pack(pixels), palettes.select("image_id", "centres"), ["image_id"]
    )
    return tiling.unpack(map_rows(tiles, quantize_tiles, TILES_SCHEMA))


def quantize_image_array(rgba: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Map each pixel of an in-memory RGBA array to the nearest palette colour."""
    return _quantize_colours(to_argb(rgba), centres.reshape(-1, 3)).reshape(rgba.shape)


def lattice_centres(num_colours: int = DEFAULT_NUM_COLOURS) -> np.ndarray:
    """Return centres spaced evenly through the RGB cube."""
    return _argb_to_points(build_colour_lattice(num_colours))


def fit_shared_palette(
    pixels: DataFrame, initial_centres: np.ndarray, criteria: StoppingCriteria
) -> KMeansModel:
    """Fit one model to all images' distinct pixels, using a histogram of at most 2^24 colours."""
    return kmeans.fit(_build_colour_histogram(pixels), initial_centres, criteria)


def quantize_with_shared_palette(pixels: DataFrame, centres: np.ndarray) -> DataFrame:
    """Map each pixel to the nearest colour in a shared palette and add its ``cluster_id``."""
    palette_argb = constant(to_argb(_centres_to_rgba(centres)).tolist(), "array<int>")
    assigned_df = kmeans.with_nearest_centre(
        pixels, centres, normalize_channels("argb")
    )
    return assigned_df.withColumn("argb", palette_argb[col("cluster_id")]).drop(
        "squared_distance"
    )


def compute_palette_snr(pixels: DataFrame, centres: np.ndarray) -> DataFrame:
    """Compute each image's SNR: summed colour norms over summed distances to the palette."""
    assigned_df = kmeans.with_nearest_centre(
        pixels.withColumn("v", normalize_channels("argb")), centres, "v"
    )
    agg_exprs = (
        "count(*) AS n_points",
        "sum(sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])) AS signal",
        "sum(sqrt(squared_distance)) AS noise",
    )
    totals_df = assigned_df.groupBy("image_id").agg(*map(expr, agg_exprs))
    return totals_df.selectExpr(
        "*", "if(noise = 0, double('inf'), signal / noise) AS snr"
    )


def _split_by_image_size(pixels: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split into small-image pixels and deduplicated large-image pixels (``None`` if absent)."""
    hot_keys = find_hot_keys(pixels, ["image_id"])
    if hot_keys is None:
        return pixels, None
    small_df, large_df = hot_keys.split(pixels)
    return small_df, stage_as_parquet(large_df.distinct(), "large-images")


def _apply_per_image(
    pixels: DataFrame, image_fn: Callable[[int, np.ndarray], list[tuple]], schema: str
) -> DataFrame:
    """Call ``image_fn`` with the colours of each image's distinct pixels, sorted by x then y."""

    def process_image(
        image_id: int, positions: np.ndarray, argb: np.ndarray
    ) -> list[tuple]:
        return image_fn(image_id, argb[np.unique(positions, return_index=True)[1]])

    position_expr = "shiftleft(bigint(x), 32) + (y + 2147483648) AS place"
    indexed_df = pixels.selectExpr("image_id", position_expr, "argb")
    return map_groups(indexed_df, "image_id", process_image, schema)


def _fit_palettes_distributed(pixels: DataFrame, spec: PaletteSpec) -> DataFrame:
    """Fit large images in bounded batches, appending their palettes to a scratch table."""
    spark = pixels.sparkSession
    batch_size = limits.MODELS_PER_PASS.of(pixels)
    path = make_scratch_path(spark, "palettes")
    seeds = select_large_image_seeds(pixels, spec.seeding, spec.colours)
    seeds = checkpoint(seeds.orderBy("image_id"))
    histogram_df = _build_colour_histogram(
        pixels.withColumnRenamed("image_id", "model"), "model"
    )
    if seeds.count() > batch_size:
        # Sort so that each batch's range filter can skip the Parquet row groups of other images.
        histogram_df = stage_as_parquet(histogram_df.orderBy("model", "rgb"), "colours")
    seed_rows = seeds.toLocalIterator()
    while batch := list(islice(seed_rows, batch_size)):
        initial_centres = {
            row.image_id: _argb_to_points(np.array(row.seeds)) for row in batch
        }
        batch_df = histogram_df.filter(
            col("model").between(min(initial_centres), max(initial_centres))
        )
        models = kmeans.fit_per_model(batch_df, initial_centres, spec.rule)
        rows = (_to_palette_row(image_id, model) for image_id, model in models.items())
        create_small_dataframe(spark, rows, _PALETTES_SCHEMA).write.parquet(
            path, mode="append"
        )
    return spark.read.schema(_PALETTES_SCHEMA).parquet(path)


def _build_colour_histogram(pixels: DataFrame, *by: str) -> DataFrame:
    histogram_df = pixels.groupBy(*by, expr("argb & 16777215 AS rgb")).agg(
        count("*").alias("weight")
    )
    return histogram_df.withColumn("vector", normalize_channels("rgb"))


def _fit_palette_locally(argb: np.ndarray, spec: PaletteSpec) -> KMeansModel:
    rgb, weights = np.unique(argb & 0xFFFFFF, return_counts=True)
    initial_model = KMeansModel(
        _argb_to_points(select_image_seeds(argb, spec.seeding, spec.colours))
    )
    return lloyd.fit_models(
        {0: initial_model},
        lloyd.make_local_stats_fn(_argb_to_points(rgb), weights),
        spec.rule,
    )[0]


def _to_palette_row(image_id: int, model: KMeansModel) -> tuple:
    return image_id, model.centres.ravel(), model.iterations, model.tally.snr


def _argb_to_points(argb: np.ndarray) -> np.ndarray:
    return to_rgba(argb)[:, :3] / CHANNEL_SCALE


def _centres_to_rgba(centres: np.ndarray) -> np.ndarray:
    """Convert centres to opaque RGBA colours, truncating each channel."""
    return np.column_stack(
        [centres * CHANNEL_SCALE, np.full(len(centres), 255)]
    ).astype(np.uint8)


def _quantize_colours(argb: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _centres_to_rgba(centres)[
        lloyd.find_nearest_centres(_argb_to_points(argb), centres)[0]
    ]
