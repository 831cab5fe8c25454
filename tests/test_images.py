"""Tests for decoding, blurring and encoding images."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.colours import RGBA, unpack
from millrace.jobs import pictures
from millrace.operators.raster import box_blur
from millrace.queries import images
from millrace.sinks.images import encode_images
from millrace.sources.images import decode, parse_images
from millrace.sources.quarantine import get_valid_rows
from tests import brute_force, plain_png
from tests.awkward_tables import argb
from tests.support import assert_same_rows, table


def to_pixel_rows(rasters):
    return [
        (i, *coords, *rgba)
        for i, image in rasters.items()
        for coords, rgba in image.items()
    ]


def collect_rgba_rows(pixels_df):
    return (
        pixels_df.withColumns(unpack("argb"))
        .select(pixels_df.columns[0], "x", "y", *RGBA)
        .collect()
    )


def assert_encoded_matches_rasters(encoded_rows, rasters):
    assert sorted(row.image_id for row in encoded_rows) == sorted(rasters)
    for row in encoded_rows:
        image = rasters[row.image_id]
        xs, ys = (range(min(axis), max(axis) + 1) for axis in zip(*image))
        canvas = [[image.get((x, y), (0, 0, 0, 0)) for x in xs] for y in ys]
        digest = hashlib.sha256(
            bytes(v for scanline in canvas for pixel in scanline for v in pixel)
        )
        assert row[1:5] == (len(xs), len(ys), len(image), digest.hexdigest())
        assert plain_png.decode(bytes(row.png)) == canvas


shapes = st.tuples(st.integers(1, 9), st.integers(1, 9), st.sampled_from([3, 4]))


@settings(deadline=None)
@given(st.lists(shapes, max_size=4), st.sampled_from([None, 1, 20]), st.integers())
def test_decode_reverses_all_png_filters_for_full_images_and_bands(
    sizes, band_pixels, seed
):
    rng = random.Random(seed)
    originals = [
        [[tuple(rng.randbytes(channels)) for _ in range(width)] for _ in range(height)]
        for width, height, channels in sizes
    ]
    files = [plain_png.encode(rows, rng.choices(range(5), k=9)) for rows in originals]
    decoded = [[] for _ in files]
    for band in decode(enumerate(files), band_pixels):
        assert band.top == len(decoded[band.key])
        decoded[band.key] += band.rgba.tolist()
    assert decoded == [
        [[[*p, 255][:4] for p in row] for row in rows] for rows in originals
    ]


def test_read_images_decodes_valid_files_to_pixel_rows(tables):
    expected = [
        (file_id, x, y, max(image)[0] + 1, max(image)[1] + 1, *rgba)
        for file_id, image in brute_force.decode_image_files(tables).items()
        for (x, y), rgba in image.items()
    ]
    assert_same_rows(tables.run(images.read_images).collect(), expected)


def test_decoding_in_bands_preserves_pixel_coordinates(awkward):
    pixels_df = get_valid_rows(
        parse_images(awkward.read("image_files"), band_pixels=25)
    )
    assert_same_rows(
        collect_rgba_rows(pixels_df),
        to_pixel_rows(brute_force.decode_image_files(awkward)),
    )


def test_blur_job_matches_reference_blur(case):
    expected = {
        i: brute_force.blur(image, 3)
        for i, image in brute_force.decode_image_files(case).items()
    }
    assert_same_rows(
        case.run(images.blur_images_job).collect(), to_pixel_rows(expected)
    )


def test_blur_job_quarantines_unreadable_files_and_exports_the_rest(
    awkward, any_plan, tmp_path
):
    png_dir = tmp_path / "png"
    files_df = awkward.read("image_files")
    pictures.blur_files(files_df, str(tmp_path), radius=1, png_folder=str(png_dir))

    valid_images, png_dir = (
        brute_force.decode_image_files(awkward),
        png_dir / (png_dir / "LATEST").read_text(),
    )
    exported = {
        int(f.stem): plain_png.decode(f.read_bytes()) for f in png_dir.iterdir()
    }
    assert {
        i: brute_force.index_by_coordinates(rows) for i, rows in exported.items()
    } == {i: brute_force.blur(image, 1) for i, image in valid_images.items()}
    quarantined_df = awkward.spark.read.parquet(
        f"{tmp_path}/pictures/verdict=quarantined"
    )
    unreadable_files = [
        row for row in awkward.sql("FROM image_files") if row[0] not in valid_images
    ]
    assert_same_rows(
        quarantined_df.select("file_id", "raw").collect(), unreadable_files
    )


@pytest.mark.parametrize("radius, tile_side", [(0, 4), (1, 3), (3, 1), (5, 16)])
def test_blur_matches_reference_across_tile_boundaries(awkward, radius, tile_side):
    rasters = brute_force.load_rasters(awkward)
    expected = {i: brute_force.blur(image, radius) for i, image in rasters.items()}
    blurred_df = box_blur(awkward.read("pixels"), radius, tile_side)
    assert_same_rows(collect_rgba_rows(blurred_df), to_pixel_rows(expected))


def test_blur_clips_kernel_at_image_edges(spark):
    pixels = [(1, x, 0, argb(0, 0, blue, 0)) for x, blue in enumerate([10, 20, 61])]
    blurred_df = box_blur(table(spark, "pixels", pixels), radius=1)
    assert [pixel.argb for pixel in blurred_df.orderBy("x").collect()] == [15, 30, 40]


def test_written_images_decode_to_source_rasters(tables):
    assert_encoded_matches_rasters(
        tables.run(images.write_images).collect(), brute_force.load_rasters(tables)
    )


def test_encoded_strips_merge_into_valid_png(awkward, any_plan):
    encoded_df = encode_images(awkward.read("pixels"), strip_pixels=20)
    assert_encoded_matches_rasters(
        encoded_df.collect(), brute_force.load_rasters(awkward)
    )


def test_assemble_images_overwrites_previous_output(spark, output):
    for image_id in 1, 2:
        pictures.assemble_images(table(spark, "pixels", [(image_id, 0, 0, -1)]), output)
    assert [
        row.image_id for row in spark.read.parquet(f"{output}/images").collect()
    ] == [2]
