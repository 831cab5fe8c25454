"""Parse terrain layouts stored as text grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    posexplode,
    regexp_count,
    split,
    struct,
    substring_index,
)

# Special characters in a layout. Any other character is an ordinary ground cell.
GAP = "-"
START = "S"
GOAL = "T"


def explode_grid_cells(terrains: DataFrame) -> DataFrame:
    """Return one row per ground cell, flagging each terrain's first start and first goal.

    Both are located before the layout is exploded, which avoids a shuffle.
    """
    return (
        terrains.withColumns(
            {"start": _locate_first_cell(START), "goal": _locate_first_cell(GOAL)}
        )
        .select("*", posexplode(split("layout", "\n")).alias("row_no", "line"))
        .select("*", posexplode(split("line", "")).alias("col_no", "symbol"))
        .filter(f"symbol NOT IN ('', '{GAP}')")
        .selectExpr(
            "terrain_id",
            "row_no",
            "col_no",
            "symbol",
            "row_no = start.row_no AND col_no = start.col_no AS is_start",
            "row_no = goal.row_no AND col_no = goal.col_no AS is_goal",
        )
    )


def _locate_first_cell(symbol: str) -> Column:
    """Return the row and column of the first ``symbol``, or just past the layout if absent."""
    prefix = substring_index("layout", symbol, 1)
    return struct(
        regexp_count(prefix, lit("\n")).alias("row_no"),
        length(substring_index(prefix, "\n", -1)).alias("col_no"),
    )
