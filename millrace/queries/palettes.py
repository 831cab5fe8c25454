"""Palette fitting and colour quantization queries for pixel tables and image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.colours import RGB, RGBA, unpack
from millrace.jobs import palettes as jobs
from millrace.jobs import pictures
from millrace.operators import palettes
from millrace.plans.storage import make_scratch_path
from millrace.sources.tables import read_table


def seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each image's initial colours using the stride, density and lattice strategies."""
    seeds_df = palettes.select_seed_colours(_read_pixels(spark, data_dir)).withColumns(
        unpack("argb")
    )
    return seeds_df.select("image_id", "strategy", "cluster_id", *RGB)


def cluster_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lattice palette's signal-to-noise ratio (SNR) for each image."""
    return palettes.compute_palette_snr(
        _read_pixels(spark, data_dir).distinct(), palettes.lattice_centres()
    )


def kmeans_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all pixel colours to convergence, seeded from random pixels, and write the centres."""
    centres_df = jobs.cluster_colours(
        _read_pixels(spark, data_dir), make_scratch_path(spark, "colours")
    )
    return centres_df.select(
        "cluster_id", "centre", "previous_centre", "rounds", "n_points", "squared_error"
    )


def shared_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shared palette in five iterations, write it and use it to quantize all images."""
    quantized_df = jobs.apply_shared_palette(
        _read_pixels(spark, data_dir), make_scratch_path(spark, "palette")
    )
    return quantized_df.withColumns(unpack("argb")).select(
        "image_id", "x", "y", "cluster_id", *RGBA
    )


def palette_to_target_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write a palette for each image, iterating until it reaches the target SNR."""
    return jobs.learn_image_palettes(
        _read_pixels(spark, data_dir), make_scratch_path(spark, "palettes")
    )


def quantize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each image with its own fitted palette."""
    pixels_df = _read_pixels(spark, data_dir)
    quantized_df = palettes.quantize_per_image(
        pixels_df, palettes.fit_palettes(pixels_df)
    )
    return quantized_df.withColumns(unpack("argb")).select("image_id", "x", "y", *RGBA)


def quantize_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the colour quantization job and return the pixels of its output PNG files."""
    files_df = read_table(spark, data_dir, "image_files")
    return pictures.extract_pixels(
        pictures.quantize_files(files_df, make_scratch_path(spark, "quantized"))
    )


def _read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixels")
