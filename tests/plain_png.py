"""Byte-by-byte reference PNG encoder and decoder for testing the library's vectorized codec."""

import struct
import zlib

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def encode_chunk(tag, body):
    return (
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
    )


def assemble_png(header, data):
    """Build a PNG with a tEXt chunk and the image data split across two IDAT chunks."""
    chunks = [
        encode_chunk(b"IHDR", struct.pack(">IIBBBBB", *header)),
        encode_chunk(b"tEXt", b"Comment\0made up"),
        encode_chunk(b"IDAT", data[:5]),
        encode_chunk(b"IDAT", data[5:]),
        encode_chunk(b"IEND", b""),
    ]
    return SIGNATURE + b"".join(chunks)


def encode(image, filters=(0, 1, 2, 3, 4)):
    """Encode rows of RGB or RGBA tuples as a PNG, cycling through ``filters`` row by row."""
    channels, width = len(image[0][0]), len(image[0])
    above, data = bytes(width * channels), bytearray()
    for y, pixels in enumerate(image):
        row, filter_type = (
            bytes(v for pixel in pixels for v in pixel),
            filters[y % len(filters)],
        )
        data.append(filter_type)
        data.extend(
            (v - _predict(filter_type, row, above, i, channels)) % 256
            for i, v in enumerate(row)
        )
        above = row
    header = (width, len(image), 8, 6 if channels == 4 else 2, 0, 0, 0)
    return assemble_png(header, zlib.compress(data))


def decode(data):
    """Return rows of RGBA tuples, or None if the file is not a complete 8-bit RGB or RGBA PNG."""
    try:
        return _decode(data)
    except (AssertionError, KeyError, TypeError, struct.error, zlib.error):
        return None


def _decode(data):
    assert data[:8] == SIGNATURE
    offset, chunks = 8, {}
    while b"IEND" not in chunks:
        length, kind = struct.unpack_from(">I4s", data, offset)
        body = data[offset + 8 : offset + 8 + length]
        assert data[offset : offset + 12 + length] == encode_chunk(kind, body)
        chunks[kind] = chunks.get(kind, b"") + body
        offset += 12 + length
    width, height, *kind = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    channels = {(8, 2, 0, 0, 0): 3, (8, 6, 0, 0, 0): 4}[tuple(kind)]
    inflated = zlib.decompress(chunks[b"IDAT"])
    stride = 1 + width * channels
    assert width and height and len(inflated) == height * stride
    above, image = bytes(stride), []
    for start in range(0, len(inflated), stride):
        row = bytearray(inflated[start + 1 : start + stride])
        for i in range(len(row)):
            row[i] = (row[i] + _predict(inflated[start], row, above, i, channels)) % 256
        image.append(
            [(*row[i : i + channels], 255)[:4] for i in range(0, len(row), channels)]
        )
        above = row
    return image


def _predict(filter_type, row, above, i, channels):
    left, upper_left = (
        (row[i - channels], above[i - channels]) if i >= channels else (0, 0)
    )
    paeth = min(
        left, above[i], upper_left, key=lambda v: abs(left + above[i] - upper_left - v)
    )
    return {0: 0, 1: left, 2: above[i], 3: (left + above[i]) // 2, 4: paeth}[
        filter_type
    ]
