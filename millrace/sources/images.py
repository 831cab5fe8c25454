"""Decode image files into one row per pixel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from millrace.plans import limits
from millrace.plans.batches import map_rows
from millrace.sources import png

# Target pixel count per decode batch. Small images are batched; large ones are decoded separately.
PIXELS_PER_BATCH = 1 << 19

STRIP_SCHEMA = (
    "image_id bigint, width int, height int, strip_rows int, top int, band array<int>"
)

_BAND_SCHEMA = (
    "width int, height int, top int, band array<int>, problem string, raw binary"
)


class Band(NamedTuple):
    """Consecutive rows of an image, as ``rows x width x RGBA``, starting at row ``top``."""

    key: Any
    height: int
    top: int
    rgba: np.ndarray


class DecodeFailure(NamedTuple):
    """A file that could not be decoded."""

    key: Any
    problem: str
    raw: bytes | None


def parse_images(
    files: DataFrame,
    passthrough_cols: Sequence[str] = (),
    band_pixels: int = PIXELS_PER_BATCH,
) -> DataFrame:
    """Decode images into one row per pixel, or one error row per unreadable file.

    The columns are ``file_id, x, y, width, height, argb, problem, raw``, plus any in
    ``passthrough_cols``. Pixels are returned from Python as packed arrays and exploded in the JVM.
    """

    def decode_bands(rows: Iterable[tuple]) -> Iterator[tuple]:
        for item in decode(((key, data) for *key, data in rows), band_pixels):
            if isinstance(item, DecodeFailure):
                yield *item.key, None, None, None, None, item.problem, item.raw
            else:
                width = item.rgba.shape[1]
                yield *item.key, width, item.height, item.top, to_argb(
                    item.rgba
                ), None, None

    key_schema = files.select("file_id", *passthrough_cols).schema
    packed = map_rows(
        files.select(*key_schema.names, "file_bytes"),
        decode_bands,
        f"{key_schema.toDDL()}, {_BAND_SCHEMA}",
    )
    pixels = explode_pixels(packed)
    return pixels.select(
        *key_schema.names, "x", "y", "width", "height", "argb", "problem", "raw"
    )


def explode_pixels(bands: DataFrame) -> DataFrame:
    """Explode ``band`` into per-pixel ``x``, ``y`` and ``argb``, keeping rows with no pixels."""
    exploded = bands.selectExpr("*", "posexplode_outer(band) AS (place, argb)")
    return exploded.selectExpr(
        "*", "place % width AS x", "int(top + place DIV width) AS y"
    )


def parse_strips(files: DataFrame, halo: int = 0) -> DataFrame:
    """Decode images into packed horizontal strips: ``STRIP_SCHEMA`` plus ``problem`` and ``raw``.

    A strip covers ``strip_rows`` rows starting at ``top``. Its ``band`` also includes up to
    ``halo`` rows above and below them. A small image is a single strip.
    """
    strip_pixels = limits.STRIP_PIXELS.of(files)

    def decode_strips(rows: Iterable[tuple]) -> Iterator[tuple]:
        for item in decode(rows):
            if isinstance(item, DecodeFailure):
                yield item.key, None, None, None, None, None, item.problem, item.raw
                continue
            height, width, _ = item.rgba.shape
            strip_rows = max(1, halo, strip_pixels // width)
            for top in range(0, height, strip_rows):
                band = to_argb(item.rgba[max(0, top - halo) : top + strip_rows + halo])
                yield item.key, width, height, strip_rows, top, band, None, None

    files = files.select("file_id", "file_bytes")
    return map_rows(files, decode_strips, f"{STRIP_SCHEMA}, problem string, raw binary")


def decode(
    files: Iterable[tuple[Any, bytes | None]], band_pixels: int | None = None
) -> Iterator[Band | DecodeFailure]:
    """Decode ``(key, bytes)`` pairs inside a task, whole or in bands of about ``band_pixels``."""
    batch: list[tuple[Any, png.Scanlines]] = []
    batch_pixels = 0
    for key, data in files:
        try:
            scanlines = png.inflate(data)
        except png.PngDecodeError as error:
            yield DecodeFailure(key, str(error), data)
            continue
        if scanlines.width * scanlines.height > (band_pixels or PIXELS_PER_BATCH):
            band_rows = (
                max(1, band_pixels // scanlines.width)
                if band_pixels
                else scanlines.height
            )
            yield from _decode_in_bands(key, scanlines, band_rows)
            continue
        batch.append((key, scanlines))
        batch_pixels += scanlines.width * scanlines.height
        if batch_pixels >= PIXELS_PER_BATCH:
            yield from _decode_batch(batch)
            batch, batch_pixels = [], 0
    yield from _decode_batch(batch)


def to_argb(rgba: np.ndarray) -> np.ndarray:
    """Pack RGBA bytes into a flat array of ARGB integers."""
    return np.ascontiguousarray(rgba[..., [2, 1, 0, 3]], np.uint8).view("<i4").ravel()


def to_rgba(argb: np.ndarray) -> np.ndarray:
    """Unpack ARGB integers into rows of RGBA bytes, using only the low 32 bits of each."""
    return argb.astype("<u4").view(np.uint8).reshape(-1, 4)[:, [2, 1, 0, 3]]


def _decode_batch(batch: list[tuple[Any, png.Scanlines]]) -> Iterator[Band]:
    images = png.unfilter([scanlines for _, scanlines in batch])
    for (key, scanlines), image in zip(batch, images):
        yield Band(key, scanlines.height, 0, image)


def _decode_in_bands(
    key: Any, scanlines: png.Scanlines, band_rows: int
) -> Iterator[Band]:
    image = png.unfilter_large(scanlines)
    for top in range(0, scanlines.height, band_rows):
        yield Band(key, scanlines.height, top, image[top : top + band_rows])
