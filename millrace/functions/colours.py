"""Column expressions for colours packed as four unsigned bytes in a signed 32-bit integer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, shiftleft, shiftright

from millrace.functions.columns import ColumnOrName
from millrace.functions.numbers import clamp

# Channel layouts, ordered from the most to the least significant byte.
RGB = ("red", "green", "blue")
ARGB = ("alpha", *RGB)
RGBA = (*RGB, "alpha")

# Dividing a channel by this gives a value in [0, 1) that is exactly representable as a double.
CHANNEL_SCALE = 256

_CHANNEL_SHIFTS = (24, 16, 8, 0)


def unpack(packed: ColumnOrName, layout: Sequence[str] = ARGB) -> dict[str, Column]:
    """Unpack a colour into four channels (0 to 255), keyed by name for ``withColumns``."""
    return {
        name: shiftright(packed, shift).bitwiseAND(255)
        for name, shift in zip(layout, _CHANNEL_SHIFTS)
    }


def pack(
    layout: Sequence[str] = ARGB, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Pack the integer columns named in ``layout``, substituting any given in ``overrides``."""
    channels = [(overrides or {}).get(name, name) for name in layout]
    return reduce(
        lambda a, b: a.bitwiseOR(b), map(shiftleft, channels, _CHANNEL_SHIFTS)
    )


def normalize_channels(packed: ColumnOrName, names: Sequence[str] = RGB) -> Column:
    """Return the named channels of an ARGB colour as a vector scaled to [0, 1)."""
    channels = unpack(packed)
    return array(*(channels[name] / CHANNEL_SCALE for name in names))


def to_channel(value: ColumnOrName) -> Column:
    """Clamp a number to [0, 255] and truncate it to an integer."""
    return clamp(value, 0, 255).cast("int")


def to_rgb555(packed: ColumnOrName) -> Column:
    """Convert ARGB to a 15-bit colour using the top five bits of red, green and blue."""
    channels = unpack(packed)
    red, green, blue = (shiftright(channels[name], 3) for name in RGB)
    return red * 1024 + green * 32 + blue
