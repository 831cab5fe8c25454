"""Tests that every raw file is ingested or quarantined, regardless of name, size or format."""

import numpy as np
import pytest

from millrace.errors import InputError
from millrace.jobs import ingest, pictures
from millrace.sources.feeds import parse_posts
from millrace.sources.files import read_dictionary, read_feed_files, read_image_files
from tests import plain_png
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import write_files, table

PNG = plain_png.encode([[(1, 2, 3, 4)]])


def test_hidden_images_are_loaded_and_empty_images_are_quarantined(
    spark, tmp_path, output
):
    input_files = {
        "a b.png": PNG,
        "_DSC0001.png": PNG,
        ".x/c": PNG,
        "empty.png": b"",
        "_SUCCESS": b"",
    }
    images_df = read_image_files(spark, write_files(tmp_path / "in", input_files))
    assert ingest.load_images(images_df, output).count() == 3
    assert spark.read.parquet(f"{output}/pixels/verdict=quarantined").count() == 1
    with pytest.raises(InputError, match="not a PNG"):
        ingest.load_images(images_df, output, strict=True)


def test_feed_name_comes_from_top_level_directory(spark, tmp_path):
    pages_df = read_feed_files(
        spark, write_files(tmp_path, {"_dev/1.json": "[]", "bob/2024/3.json": ""})
    )
    assert sorted(pages_df.select("feed", "body").collect()) == [
        ("_dev", "[]"),
        ("bob", ""),
    ]


def test_line_numbering_includes_hidden_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"A +%.txt": "one\n", "_b": "two\r\n\nthree\n", "c": "four", "d": ""}
    )
    words = ["one", "two", "", "three", "four"]
    assert sorted(read_dictionary(spark, input_dir).collect()) == list(
        enumerate(words, 1)
    )


def test_image_format_is_detected_from_content(spark, tmp_path, output):
    def encode_image(image_format):
        java = spark._jvm.java
        image = java.awt.image.BufferedImage(1, 1, 1)
        stream = java.io.ByteArrayOutputStream()
        image.setRGB(0, 0, 0xC86432)
        spark._jvm.javax.imageio.ImageIO.write(image, image_format, stream)
        return bytes(stream.toByteArray())

    input_files = {
        f"_{image_format}.png": encode_image(image_format)
        for image_format in ("bmp", "gif", "jpeg")
    }
    input_files |= {"a.txt": PNG, "b.png": PNG[:40], "c.jpg": b""}
    images_df = read_image_files(spark, write_files(tmp_path / "in", input_files))
    pixels = ingest.load_mixed_images(images_df, output).orderBy("file_id").collect()
    expected = [[200, 100, 50, 255]] * 3 + [[1, 2, 3, 4]]
    assert np.array([row[-4:] for row in pixels]) == pytest.approx(
        np.array(expected), abs=3
    )
    assert spark.read.parquet(f"{output}/pixels/verdict=quarantined").count() == 2


def test_string_element_is_rejected_in_page_with_duplicate_json_keys(spark):
    body = r'[{"text":"a","retweets":1,"u":{"k":1,"k":2}},"{\"text\":\"fake\",\"retweets\":3}"]'
    parsed_df = parse_posts(
        table(spark, "feed_pages", [(1, "f", BASE_TIMESTAMP, body)])
    )
    assert parsed_df.select("text", "problem").collect() == [
        ("a", None),
        (None, "unusable element"),
    ]


def test_latest_export_excludes_files_from_previous_runs(spark, tmp_path, output):
    for image_ids in (1, 2), (3,):
        pixels_df = table(
            spark, "pixels", [(image_id, 0, 0, -1) for image_id in image_ids]
        )
        pictures.assemble_images(pixels_df, output, png_folder=str(tmp_path))
    latest_dir = tmp_path / (tmp_path / "LATEST").read_text()
    assert [file.name for file in latest_dir.iterdir()] == ["3.png"]
