"""Neighbourhood operations on rasters stored as ``image_id, x, y, argb`` rows.

Images are split into tiles of bounded size, each with a halo of pixels from adjacent tiles. This
takes a single shuffle and distributes a large mosaic in the same way as many small images.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.plans.batches import map_rows
from millrace.sources.images import to_argb, to_rgba

BLUR_RADIUS = 3
TILE_SIDE = 256
TILES_SCHEMA = "image_id bigint, tile_x bigint, tile_y bigint, cells array<bigint>"


@dataclass(frozen=True)
class Tiling:
    """A grid of ``side`` by ``side`` tiles, each extended by ``halo`` pixels on every edge.

    Each entry in a tile's ``cells`` packs a pixel's index in that extended window into the high
    32 bits and its colour into the low 32 bits. The grid starts at ``-halo``, so a small image at
    the origin maps to a single tile.
    """

    side: int = TILE_SIDE
    halo: int = 0

    @property
    def window(self) -> int:
        return self.side + 2 * self.halo

    def pack(self, pixels: DataFrame) -> DataFrame:
        """Group pixels into one row per tile, deduplicating them before the shuffle."""
        overlap = 2 * self.halo
        for axis in "xy":
            first_tile = f"floor({axis} / {self.side})"
            last_tile = f"floor(({axis} + {overlap}L) / {self.side})"
            pixels = pixels.selectExpr(
                "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
            )
        local_x, local_y = (
            f"({axis} - tile_{axis} * {self.side} + {overlap})" for axis in "xy"
        )
        cell_sql = f"shiftleft({local_y} * {self.window} + {local_x}, 32) | (argb & 4294967295)"
        return pixels.groupBy("image_id", "tile_x", "tile_y").agg(
            expr(f"collect_set({cell_sql}) AS cells")
        )

    def unpack(self, tiles: DataFrame) -> DataFrame:
        """Explode tiles into one pixel row per cell."""
        overlap = 2 * self.halo
        index_sql = "shiftright(cell, 32)"
        return tiles.selectExpr("*", "explode(cells) AS cell").selectExpr(
            "* EXCEPT (tile_x, tile_y, cells, cell)",
            f"int(tile_x * {self.side} - {overlap} + {index_sql} % {self.window}) AS x",
            f"int(tile_y * {self.side} - {overlap} + {index_sql} DIV {self.window}) AS y",
            "int(shiftright(shiftleft(cell, 32), 32)) AS argb",
        )


def recolour_cells(cells: np.ndarray, rgba: np.ndarray) -> np.ndarray:
    """Replace the colour of each packed cell, preserving its position."""
    return (cells >> 32 << 32) | to_argb(rgba).view(np.uint32)


def box_blur(
    pixels: DataFrame, radius: int = BLUR_RADIUS, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Set each pixel to the floored mean colour of the pixels within ``radius`` on both axes.

    Missing pixels and out-of-bounds positions are excluded from both the sum and the count.
    """
    if radius < 0:
        raise ValueError("a radius cannot be negative")
    tiling = Tiling(max(tile_side, 2 * radius), radius)

    def blur_tiles(tiles: Iterable[tuple]) -> Iterator[tuple]:
        for *tile_key, cells in tiles:
            y, x = np.divmod(cells >> 32, tiling.window)
            is_interior = (np.minimum(x, y) >= radius) & (
                np.maximum(x, y) < radius + tiling.side
            )
            y, x = y - y.min(), x - x.min()
            channels = np.zeros((y.max() + 1, x.max() + 1, 5), np.uint8)
            channels[y, x, :4], channels[y, x, 4] = to_rgba(cells), 1
            sums = _compute_box_sums(channels, radius)[y[is_interior], x[is_interior]]
            yield *tile_key, recolour_cells(
                cells[is_interior], sums[:, :4] // sums[:, 4:]
            )

    return tiling.unpack(map_rows(tiling.pack(pixels), blur_tiles, TILES_SCHEMA))


def blur_image_array(rgba: np.ndarray, radius: int = BLUR_RADIUS) -> np.ndarray:
    """Apply the same blur as :func:`box_blur` to a complete in-memory image."""
    counts = _compute_box_sums(np.ones((*rgba.shape[:2], 1), np.uint8), radius)
    return (_compute_box_sums(rgba, radius) // counts).astype(np.uint8)


def _compute_box_sums(channels: np.ndarray, radius: int) -> np.ndarray:
    """Sum over square windows clipped at the edges, using prefix sums along each axis in turn."""
    for _ in range(2):
        indices = np.arange(len(channels))
        prefix_sums = np.zeros((len(channels) + 1, *channels.shape[1:]), np.int64)
        np.cumsum(channels, axis=0, dtype=np.int64, out=prefix_sums[1:])
        ends = np.minimum(indices + radius + 1, len(channels))
        starts = np.maximum(indices - radius, 0)
        channels = (prefix_sums[ends] - prefix_sums[starts]).swapaxes(0, 1)
    return channels
