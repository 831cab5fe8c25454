"""Encode and write pixels as lossless RGBA PNG files.

Strips of rows are filtered and compressed in separate tasks. Each ends on a byte boundary, so the
compressed strips of an image can be concatenated into a single deflate stream.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.plans.batches import map_rows
from millrace.plans.partitions import spread
from millrace.plans.skew import join_lookup
from millrace.plans.storage import write_text
from millrace.plans.task_files import write_files
from millrace.sources import png
from millrace.sources.images import to_rgba

STRIP_PIXELS = 1 << 16

_SUB_FILTER = 1
_ZLIB_HEADER = b"\x78\x9c"
_FINAL_BLOCK = b"\x03\x00"

_CANVAS_SCHEMA = "image_id bigint, width int, height int"
_STRIPS_SCHEMA = (
    f"{_CANVAS_SCHEMA}, strip_rows int, top int, n_pixels bigint, deflated binary"
)
_FILES_SCHEMA = f"{_CANVAS_SCHEMA}, n_pixels bigint, rgba_sha256 string, png binary"


def encode_images(pixels: DataFrame, strip_pixels: int = STRIP_PIXELS) -> DataFrame:
    """Encode one PNG per image, returning ``image_id, width, height, n_pixels, rgba_sha256, png``.

    The canvas is the bounding box of the image's pixels, and missing pixels are transparent
    black. Only an image's compressed output bytes are shuffled to a single task.
    """
    bounds = (
        pixels.groupBy("image_id")
        .agg(
            expr("min(x) AS min_x"),
            expr("min(y) AS min_y"),
            expr("max(x) - min(x) + 1 AS width"),
            expr("max(y) - min(y) + 1 AS height"),
        )
        .selectExpr("*", f"int(greatest(1, {strip_pixels} DIV width)) AS strip_rows")
    )
    canvas_columns = ["image_id", "width", "height", "strip_rows"]
    offset_expr = "bigint((y - min_y) % strip_rows * width + (x - min_x))"
    strips = (
        join_lookup(pixels, bounds, ["image_id"])
        .groupBy(*canvas_columns, expr("y - min_y - (y - min_y) % strip_rows AS top"))
        .agg(
            expr(
                f"collect_set(shiftleft({offset_expr}, 32) | (argb & 4294967295)) AS cells"
            )
        )
    )
    return _assemble_png_files(map_rows(strips, _compress_strips, _STRIPS_SCHEMA))


def encode_strips(strips: DataFrame, transform: Callable[..., np.ndarray]) -> DataFrame:
    """Transform decoded image strips and encode them in the format of :func:`encode_images`.

    ``transform`` receives a strip's ``top``, its band as a ``rows x width x RGBA`` array and any
    extra columns, and returns the output rows starting at ``top``.
    """

    def transform_and_compress(rows: Iterable[tuple]) -> Iterator[tuple]:
        for image_id, width, height, strip_rows, top, band, *extra_values in rows:
            rgba = transform(top, to_rgba(band).reshape(-1, width, 4), *extra_values)[
                :strip_rows
            ]
            yield image_id, width, height, strip_rows, top, len(rgba) * width, _deflate(
                rgba
            )

    return _assemble_png_files(
        map_rows(
            spread(strips, "image_id", "top"), transform_and_compress, _STRIPS_SCHEMA
        )
    )


def export_files(images: DataFrame, id_column: str, output_dir: str) -> str:
    """Write each row's ``png`` as ``<id>.png`` into a new subdirectory, and return its path.

    The ``LATEST`` pointer file in ``output_dir`` is updated only after all files are written, so
    readers never see a partial run or a mix of runs. Existing output is not deleted.
    """
    spark = images.sparkSession
    run_name = f"run-{uuid.uuid4().hex}"
    write_files(
        images.selectExpr(f"concat({id_column}, '.png')", "png"),
        f"{output_dir}/{run_name}",
    )
    write_text(spark, f"{output_dir}/LATEST", run_name)
    return f"{output_dir}/{run_name}"


def _compress_strips(strips: Iterable[tuple]) -> Iterator[tuple]:
    for image_id, width, height, strip_rows, top, packed_pixels in strips:
        rgba = np.zeros((min(strip_rows, height - top), width, 4), np.uint8)
        rgba.reshape(-1, 4)[packed_pixels >> 32] = to_rgba(packed_pixels)
        yield image_id, width, height, strip_rows, top, len(packed_pixels), _deflate(
            rgba
        )


def _assemble_png_files(strips: DataFrame) -> DataFrame:
    sorted_strips = strips.repartition("image_id").sortWithinPartitions(
        "image_id", "top"
    )
    return map_rows(sorted_strips, _assemble_pngs, _FILES_SCHEMA)


def _assemble_pngs(strips: Iterable[tuple]) -> Iterator[tuple]:
    """Assemble sorted, compressed strips into one PNG per image.

    Both checksums are computed sequentially, so strips are decompressed one at a time.
    """
    for (image_id, width, height, strip_rows), image_strips in groupby(
        strips, lambda strip: strip[:4]
    ):
        header = struct.pack(png.IHDR, width, height, 8, png.RGBA_TYPE, 0, 0, 0)
        png_bytes = bytearray(
            png.SIGNATURE
            + _encode_chunk(b"IHDR", header)
            + _encode_chunk(b"IDAT", _ZLIB_HEADER)
        )
        digest = hashlib.sha256()
        adler = zlib.adler32(b"")
        n_pixels = 0
        *_, next_top, n_strip_pixels, deflated = next(image_strips)
        for top in range(0, height, strip_rows):
            shape = (min(strip_rows, height - top), width, 4)
            if top == next_top:
                chunk_data = deflated
                n_pixels = n_pixels + n_strip_pixels
                *_, next_top, n_strip_pixels, deflated = next(
                    image_strips, (None, 0, b"")
                )
            else:
                chunk_data = _deflate(np.zeros(shape, np.uint8))
            png_bytes += _encode_chunk(b"IDAT", chunk_data)
            scanlines = zlib.decompressobj(-zlib.MAX_WBITS).decompress(chunk_data)
            adler = zlib.adler32(scanlines, adler)
            deltas = (
                np.frombuffer(scanlines, np.uint8)
                .reshape(shape[0], -1)[:, 1:]
                .reshape(shape)
            )
            digest.update(deltas.cumsum(axis=1, dtype=np.uint8))
        png_bytes += _encode_chunk(
            b"IDAT", _FINAL_BLOCK + adler.to_bytes(4, "big")
        ) + _encode_chunk(b"IEND", b"")
        yield image_id, width, height, n_pixels, digest.hexdigest(), png_bytes


def _to_scanlines(rgba: np.ndarray) -> np.ndarray:
    samples = rgba.reshape(len(rgba), -1)
    scanlines = np.full((len(rgba), 1 + samples.shape[1]), _SUB_FILTER, np.uint8)
    scanlines[:, 1:] = samples
    scanlines[:, 5:] -= samples[:, :-4]
    return scanlines


def _deflate(rgba: np.ndarray) -> bytes:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return compressor.compress(_to_scanlines(rgba)) + compressor.flush(
        zlib.Z_SYNC_FLUSH
    )


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        len(data).to_bytes(4, "big")
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4, "big")
    )
