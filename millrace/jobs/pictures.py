"""Blur and colour quantization jobs for image files.

Files are decoded into packed strips of rows, which are distributed across the cluster, transformed
and compressed independently, and reassembled into files. Images of all sizes use the same code
path, and the result is written once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from millrace.functions.colours import RGBA, unpack
from millrace.operators.lloyd import StoppingCriteria
from millrace.operators.palettes import (
    DEFAULT_NUM_COLOURS,
    PaletteSpec,
    fit_palettes_from_strips,
    quantize_image_array,
)
from millrace.operators.raster import BLUR_RADIUS, blur_image_array
from millrace.plans.storage import store
from millrace.plans.workspace import Workspace
from millrace.sinks.images import encode_images, encode_strips, export_files
from millrace.sources.images import parse_images, parse_strips
from millrace.sources.quarantine import (
    get_valid_rows,
    get_invalid_rows,
    quarantine_invalid_rows,
)


def blur_files(
    files: DataFrame,
    output: str,
    *,
    radius: int = BLUR_RADIUS,
    png_folder: str | None = None,
) -> DataFrame:
    """Write a box-blurred PNG for every readable file."""
    if radius < 0:
        raise ValueError("a radius cannot be negative")

    def blur_strip(top_row: int, strip: np.ndarray) -> np.ndarray:
        return blur_image_array(strip, radius)[min(top_row, radius) :]

    def blur(strips: DataFrame, _: Workspace) -> DataFrame:
        return encode_strips(strips, blur_strip).select("image_id", "png")

    return _edit_and_save(parse_strips(files, halo=radius), blur, output, png_folder)


def quantize_files(
    files: DataFrame,
    output: str,
    *,
    colours: int = DEFAULT_NUM_COLOURS,
    seeding: str = "density",
    shift_below: float = 0.001,
    snr_at_least: float | None = None,
    max_iterations: int | None = None,
    png_folder: str | None = None,
) -> DataFrame:
    """Quantize each readable image with a palette fitted to its own pixels and write the result."""
    spec = PaletteSpec(
        colours, seeding, StoppingCriteria(shift_below, snr_at_least, max_iterations)
    )

    def quantize(strips: DataFrame, workspace: Workspace) -> DataFrame:
        palettes = workspace.save(fit_palettes_from_strips(strips, spec))
        with_centres = strips.join(palettes.select("image_id", "centres"), "image_id")
        encoded = encode_strips(
            with_centres, lambda _, *args: quantize_image_array(*args)
        )
        return encoded.join(palettes, "image_id").select("image_id", "png", "rounds")

    return _edit_and_save(parse_strips(files), quantize, output, png_folder)


def assemble_images(
    pixels: DataFrame, output: str, *, png_folder: str | None = None
) -> DataFrame:
    """Encode pixel rows as one lossless PNG per image and write the result."""
    images = store(encode_images(pixels), f"{output}/images")
    if png_folder:
        export_files(images, "image_id", png_folder)
    return images


def extract_pixels(images: DataFrame) -> DataFrame:
    """Decode stored ``file_id, png`` rows into one row per pixel, preserving any extra columns."""
    extra_cols = images.drop("file_id", "png").columns
    pixels = get_valid_rows(
        parse_images(images.withColumnRenamed("png", "file_bytes"), extra_cols)
    )
    return pixels.withColumns(unpack("argb")).select(
        "file_id", "x", "y", *RGBA, *extra_cols
    )


def _edit_and_save(
    parsed: DataFrame,
    transform: Callable[[DataFrame, Workspace], DataFrame],
    output: str,
    png_folder: str | None,
) -> DataFrame:
    """Transform the images, then save them and quarantine unreadable files in a single write."""
    with Workspace(parsed.sparkSession, "strips") as workspace:
        parsed = workspace.save(parsed)
        invalid_df = get_invalid_rows(parsed).select("image_id", "problem", "raw")
        combined = transform(get_valid_rows(parsed), workspace).unionByName(
            invalid_df, allowMissingColumns=True
        )
        images = quarantine_invalid_rows(
            combined.withColumnRenamed("image_id", "file_id"), f"{output}/pictures"
        )
    if png_folder:
        export_files(images, "file_id", png_folder)
    return images
