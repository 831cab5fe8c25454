"""DuckDB reference SQL for the image queries."""

CHANNELS_CTE = """
channels AS (
    SELECT DISTINCT image_id, x, y, (argb >> 16) & 255 AS red, (argb >> 8) & 255 AS green,
           argb & 255 AS blue, (argb >> 24) & 255 AS alpha
    FROM pixels)
"""


def _pack_channels_sql(first: str, second: str, third: str, fourth: str) -> str:
    signed_high_byte = f"if({first} < 128, {first}, {first} - 256)"
    return f"({signed_high_byte} * 16777216 + {second} * 65536 + {third} * 256 + {fourth})::INT"


_BRIGHTENED_CHANNEL_EXPRS = (
    f"least({name} * 3 // 2, 255)" for name in ("red", "green", "blue")
)

PIXEL_CHANNELS = f"""
WITH {CHANNELS_CTE}
SELECT *, {_pack_channels_sql("red", "green", "blue", "alpha")} AS rgba,
       [red / 256, green / 256, blue / 256, alpha / 256] AS unit,
       {_pack_channels_sql("alpha", *_BRIGHTENED_CHANNEL_EXPRS)} AS brighter
FROM channels
"""

HIGH_COLOURS = f"""
WITH {CHANNELS_CTE}
SELECT DISTINCT 1024 * (red // 8) + 32 * (green // 8) + blue // 8 AS colour FROM channels
"""

_CHANNEL_MEAN_EXPRS = (
    f"(sum(n.{c}) // count(*))::INT AS {c}" for c in ("red", "green", "blue", "alpha")
)

BLURRED_PIXELS = f"""
WITH {CHANNELS_CTE},
reach AS (
    SELECT *, y + unnest(range(-3, 4)) AS near_y
    FROM (SELECT image_id, x, y, x + unnest(range(-3, 4)) AS near_x FROM channels))
SELECT p.image_id, p.x, p.y, {", ".join(_CHANNEL_MEAN_EXPRS)}
FROM reach p JOIN channels n ON n.image_id = p.image_id AND n.x = near_x AND n.y = near_y
GROUP BY 1, 2, 3
"""
