"""A minimal PNG decoder for 8-bit RGB and RGBA images, as Spark cannot decode a binary column."""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# From the PNG specification: the file signature, the layout of the IHDR chunk, and the samples
# per pixel for the RGB and RGBA colour types.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
IHDR = ">IIBBBBB"
RGB_TYPE, RGBA_TYPE = 2, 6
_CHANNELS_BY_COLOUR_TYPE = {RGB_TYPE: 3, RGBA_TYPE: 4}
_MAX_FILTER_TYPE = 4


class PngDecodeError(ValueError):
    """Raised when the input is not a complete PNG in a supported format."""


class Scanlines(NamedTuple):
    """Decompressed scanlines, each a filter type byte followed by filtered samples."""

    rows: np.ndarray
    samples: int

    @property
    def height(self) -> int:
        return len(self.rows)

    @property
    def width(self) -> int:
        return self.rows.shape[1] // self.samples


def inflate(data: bytes | None) -> Scanlines:
    """Validate a PNG file and return its decompressed scanlines."""
    chunks = list(_iter_chunks(data or b""))
    chunk_type, header = chunks[0]
    if chunk_type != b"IHDR" or len(header) != struct.calcsize(IHDR):
        raise PngDecodeError("damaged picture")
    width, height, bit_depth, colour_type, *methods = struct.unpack(IHDR, header)
    if (
        bit_depth != 8
        or colour_type not in _CHANNELS_BY_COLOUR_TYPE
        or any(methods)
        or not width
        or not height
    ):
        raise PngDecodeError("unsupported kind of PNG")
    expected_size = height * (1 + width * _CHANNELS_BY_COLOUR_TYPE[colour_type])
    stream = zlib.decompressobj()
    try:
        deflated = b"".join(
            body for chunk_type, body in chunks if chunk_type == b"IDAT"
        )
        inflated = stream.decompress(deflated, min(expected_size + 1, sys.maxsize))
    except zlib.error:
        raise PngDecodeError("damaged picture") from None
    if (
        len(inflated) != expected_size
        or not stream.eof
        or max(inflated[:: expected_size // height]) > _MAX_FILTER_TYPE
    ):
        raise PngDecodeError("damaged picture")
    return Scanlines(
        np.frombuffer(inflated, np.uint8).reshape(height, -1),
        _CHANNELS_BY_COLOUR_TYPE[colour_type],
    )


def unfilter(batch: Sequence[Scanlines]) -> list[np.ndarray]:
    """Reconstruct ``height x width x RGBA`` arrays from filtered scanlines.

    A pixel is predicted from its left, upper and upper-left neighbours, so the pixels on an
    anti-diagonal are independent. Each step reconstructs one diagonal across all images at once.
    """
    if not batch:
        return []
    # Pack all images into one buffer, each zero-padded on the top and left.
    end_offsets = np.cumsum(
        [(scanlines.height + 1) * (scanlines.width + 1) for scanlines in batch]
    )
    buffer = np.zeros((end_offsets[-1], 4), np.uint8)
    images, plans = [], []
    for scanlines, end in zip(batch, end_offsets):
        stride = scanlines.width + 1
        start = end - (scanlines.height + 1) * stride
        image = buffer[start:end].reshape(-1, stride, 4)[1:, 1:]
        image[..., : scanlines.samples] = scanlines.rows[:, 1:].reshape(
            *image.shape[:2], -1
        )
        images.append(image)
        y = np.flatnonzero(scanlines.rows[:, 0])[:, None]
        x = np.arange(scanlines.width)
        plan = np.empty((4, len(y), len(x)), np.int32)
        plan[0], plan[1] = x + y, start + (y + 1) * stride + x + 1
        plan[2], plan[3] = stride, scanlines.rows[y, 0]
        plans.append(plan.reshape(4, -1))

    plan = np.concatenate(plans, axis=1)
    plan = plan[:, np.argsort(plan[0], kind="stable")]
    pixels = buffer.view(np.uint32).ravel()
    for _, offsets, stride, filter_types in np.split(
        plan, np.flatnonzero(np.diff(plan[0])) + 1, axis=1
    ):
        _reconstruct_pixels(pixels, filter_types, offsets, stride)

    for scanlines, image in zip(batch, images):
        image[..., scanlines.samples :] = 255
    return images


def unfilter_large(scanlines: Scanlines) -> np.ndarray:
    """Reconstruct one image like :func:`unfilter`, using only the memory its pixels need."""
    height, width = scanlines.height, scanlines.width
    buffer = np.zeros((height + 1, width + 1, 4), np.uint8)
    image = buffer[1:, 1:]
    pixels = buffer.view(np.uint32).ravel()
    image[..., : scanlines.samples] = scanlines.rows[:, 1:].reshape(height, width, -1)
    filter_types = scanlines.rows[:, 0].copy()
    for diagonal in range(width + height - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        _reconstruct_pixels(
            pixels, filter_types[y], y * width + (width + 2 + diagonal), width + 1
        )
    image[..., scanlines.samples :] = 255
    return image


def _reconstruct_pixels(
    pixels: np.ndarray,
    filter_types: np.ndarray,
    offsets: np.ndarray,
    stride: np.ndarray | int,
) -> None:
    filtered, left, up, upper_left = (
        pixels[indices].view(np.uint8).astype(np.int16)
        for indices in (offsets, offsets - 1, offsets - stride, offsets - stride - 1)
    )
    reconstructed = filtered + _predict(
        np.repeat(filter_types, 4), left, up, upper_left
    )
    pixels[offsets] = reconstructed.astype(np.uint8).view(np.uint32)


def _predict(
    filter_types: np.ndarray, left: np.ndarray, up: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    """Compute the predictors for the Sub (1), Up (2), Average (3) and Paeth (4) filters."""
    dist_left = abs(up - upper_left)
    dist_up = abs(left - upper_left)
    dist_upper_left = abs(left + up - 2 * upper_left)
    paeth = np.where(dist_up <= dist_upper_left, up, upper_left)
    paeth = np.where(dist_left <= np.minimum(dist_up, dist_upper_left), left, paeth)
    average = (left + up) >> 1
    return (
        (filter_types == 1) * left
        + (filter_types == 2) * up
        + (filter_types == 3) * average
        + (filter_types == 4) * paeth
    )


def _iter_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not data.startswith(SIGNATURE):
        raise PngDecodeError("not a PNG")
    offset, chunk_type = len(SIGNATURE), None
    while chunk_type != b"IEND":
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        if end + 4 > len(data):
            raise PngDecodeError("cut off")
        if zlib.crc32(data[offset + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise PngDecodeError("damaged picture")
        chunk_type = data[offset + 4 : offset + 8]
        yield chunk_type, data[offset + 8 : end]
        offset = end + 4
