"""Image queries: decoding, channel operations, blurring and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions import colours
from millrace.jobs import pictures
from millrace.jobs.ingest import load_images
from millrace.operators import raster, sets
from millrace.plans.storage import make_scratch_path
from millrace.sources.tables import read_table

BRIGHTNESS_FACTOR = 1.5


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readable image files and write them to a pixel table."""
    return load_images(
        read_table(spark, data_dir, "image_files"), make_scratch_path(spark, "pixels")
    )


def write_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image's pixels as a PNG and write the results."""
    pixels_df = read_table(spark, data_dir, "pixels")
    return pictures.assemble_images(pixels_df, make_scratch_path(spark, "images"))


def pixel_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's channels unpacked, packed as RGBA, normalized to [0, 1) and brightened."""
    pixels_df = (
        read_table(spark, data_dir, "pixels")
        .distinct()
        .withColumns(colours.unpack("argb"))
    )
    brightened_channels = {
        name: colours.to_channel(col(name) * BRIGHTNESS_FACTOR) for name in colours.RGB
    }
    return pixels_df.select(
        "image_id",
        "x",
        "y",
        *colours.RGBA,
        colours.pack(colours.RGBA).alias("rgba"),
        colours.normalize_channels("argb", colours.RGBA).alias("unit"),
        colours.pack(colours.ARGB, brightened_channels).alias("brighter"),
    )


def set_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pixel colours after conversion to 15-bit RGB555."""
    colour = colours.to_rgb555("argb").alias("colour")
    return sets.image(read_table(spark, data_dir, "pixels"), colour)


def box_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a box blur to each image."""
    blurred_df = raster.box_blur(read_table(spark, data_dir, "pixels"))
    return blurred_df.withColumns(colours.unpack("argb")).select(
        "image_id", "x", "y", *colours.RGBA
    )


def blur_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blur job and return the pixels of its output PNG files."""
    files_df = read_table(spark, data_dir, "image_files")
    return pictures.extract_pixels(
        pictures.blur_files(files_df, make_scratch_path(spark, "blurred"))
    )
