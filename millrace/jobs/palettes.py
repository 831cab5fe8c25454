"""Jobs that fit and write colour palettes for raster images."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.colours import RGB, normalize_channels
from millrace.operators import kmeans, palettes
from millrace.operators.lloyd import StoppingCriteria
from millrace.operators.palettes import DEFAULT_NUM_COLOURS, PaletteSpec
from millrace.operators.sampling import sample_with_replacement
from millrace.plans.lineage import stage_as_parquet
from millrace.plans.storage import store


def cluster_colours(
    pixels: DataFrame,
    output: str,
    *,
    colours: int = DEFAULT_NUM_COLOURS,
    seed: int = 7,
    shift_below: float = 0.01,
) -> DataFrame:
    """Run k-means to convergence on all image colours from random seed pixels; write the centres."""
    samples = sample_with_replacement(pixels, ["image_id", "x", "y"], colours, seed)
    vectors = samples.withColumn("vector", normalize_channels("argb"))
    initial_centres = kmeans.collect_centres(vectors, "draw_no", len(RGB))
    model = palettes.fit_shared_palette(
        pixels.distinct(), initial_centres, StoppingCriteria(shift_below)
    )
    return store(kmeans.model_to_df(pixels.sparkSession, model), f"{output}/centres")


def apply_shared_palette(
    pixels: DataFrame,
    output: str,
    *,
    colours: int = DEFAULT_NUM_COLOURS,
    iterations: int = 5,
) -> DataFrame:
    """Fit one lattice-initialized palette for all images; write it and the quantized pixels."""
    distinct_pixels = stage_as_parquet(pixels.distinct(), "pixels")
    initial_centres = palettes.lattice_centres(colours)
    criteria = StoppingCriteria(max_iterations=iterations)
    model = palettes.fit_shared_palette(distinct_pixels, initial_centres, criteria)
    store(kmeans.model_to_df(pixels.sparkSession, model), f"{output}/palette")
    return store(
        palettes.quantize_with_shared_palette(distinct_pixels, model.centres),
        f"{output}/pixels",
    )


def learn_image_palettes(
    pixels: DataFrame,
    output: str,
    *,
    colours: int = DEFAULT_NUM_COLOURS,
    seeding: str = "stride",
    snr_at_least: float = 40.0,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit and write a palette per image, stopping each at the target SNR or iteration limit."""
    criteria = StoppingCriteria(
        snr_at_least=snr_at_least, max_iterations=max_iterations
    )
    fitted_palettes = palettes.fit_palettes(
        pixels, PaletteSpec(colours, seeding, criteria)
    )
    return store(palettes.explode_palettes(fitted_palettes), f"{output}/palettes")
