"""Tests for colour quantization with per-image and shared palettes."""

import pytest

from millrace.jobs import pictures
from millrace.operators.palettes import PaletteSpec, lattice_centres
from millrace.queries import palettes
from tests import brute_force
from tests.support import assert_same_rows


def test_quantized_files_match_reference_kmeans(case):
    expected = []
    for file_id, image in brute_force.decode_image_files(case).items():
        quantized, iterations = brute_force.quantize(image)
        expected += [
            (file_id, *coords, *rgba, iterations) for coords, rgba in quantized.items()
        ]
    assert_same_rows(case.run(palettes.quantize_images_job).collect(), expected)


def test_quantized_rasters_match_reference_kmeans(case):
    expected = [
        (image_id, *coords, *rgba)
        for image_id, image in brute_force.load_rasters(case).items()
        for coords, rgba in brute_force.quantize(image)[0].items()
    ]
    assert_same_rows(case.run(palettes.quantize_pixels).collect(), expected)


def test_snr_stopping_criterion_applies_per_image(case):
    def fit_palette(points):
        def should_stop(centres, shift, iterations):
            return (
                brute_force.snr(points, centres) >= 40 or shift == 0 or iterations == 50
            )

        initial_centres = [points[i * (len(points) // 32)] for i in range(32)]
        centres, iterations = brute_force.kmeans(points, initial_centres, should_stop)
        snr = brute_force.snr(points, centres)
        return [(i, *centre, iterations, snr) for i, centre in enumerate(centres)]

    expected = [
        (image_id, *colour)
        for image_id, image in brute_force.load_rasters(case).items()
        for colour in fit_palette(brute_force.normalize_rgb(image))
    ]
    assert_same_rows(case.run(palettes.palette_to_target_snr).collect(), expected)


def test_shared_palette_matches_reference_kmeans_after_five_iterations(tables):
    rasters = brute_force.load_rasters(tables)
    points = [
        point
        for image in rasters.values()
        for point in brute_force.normalize_rgb(image)
    ]
    initial_centres = [(i // 8 / 4, i // 2 % 4 / 4, i % 2 / 2) for i in range(32)]
    centres, _ = brute_force.kmeans(
        points, initial_centres, lambda _, __, iterations: iterations == 5
    )
    expected = [
        (image_id, *coords, *quantized_pixel)
        for image_id, image in rasters.items()
        for coords, quantized_pixel in brute_force.map_to_palette(
            image, centres
        ).items()
    ]
    assert_same_rows(tables.run(palettes.shared_palette).collect(), expected)


def test_kmeans_converges_from_random_initialization(tables):
    images = brute_force.load_rasters(tables).values()
    points = [point for image in images for point in brute_force.normalize_rgb(image)]
    rows = sorted(tables.run(palettes.kmeans_real).collect())
    assert [row.cluster_id for row in rows] == list(range(32 if points else 0))

    previous_centres = [row.previous_centre for row in rows]
    centres = [row.centre for row in rows]
    assert brute_force.moved(points, previous_centres) == centres
    assert brute_force.shift(previous_centres, centres) < 0.01
    assignments = brute_force.nearest(points, centres)
    for row in rows:
        errors = [
            squared_error
            for cluster_id, squared_error in assignments
            if cluster_id == row.cluster_id
        ]
        assert (row.n_points, row.squared_error) == (
            len(errors),
            pytest.approx(sum(errors)),
        )


@pytest.mark.parametrize("seeding", ["stride", "lattice"])
def test_quantize_job_accepts_palette_size_seeding_and_stopping_criteria(
    awkward, output, seeding
):
    options = {
        "colours": 3,
        "seeding": seeding,
        "shift_below": 0.0,
        "max_iterations": 2,
    }
    quantized_df = pictures.quantize_files(
        awkward.read("image_files"), output, **options
    )
    colours_df = pictures.extract_pixels(quantized_df).drop("x", "y").distinct()
    colour_counts = colours_df.groupBy("file_id", "rounds").count().collect()
    assert max(row.rounds for row in colour_counts) == 2
    assert max(row["count"] for row in colour_counts) == 3


@pytest.mark.parametrize("colours", [1, 2, 8, 27, 100, 512])
def test_lattice_has_distinct_colours(colours):
    assert len(set(map(tuple, lattice_centres(colours)))) == colours


def test_rejects_unknown_seeding_strategy():
    with pytest.raises(ValueError, match="seedings"):
        PaletteSpec(seeding="lucky")
