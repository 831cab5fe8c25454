"""Jobs that load raw input into typed tables and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from millrace.errors import VerificationError
from millrace.functions.colours import RGBA, unpack
from millrace.plans.batches import create_small_dataframe
from millrace.plans.storage import store
from millrace.sources import articles, wide_csv
from millrace.sources.feeds import parse_posts
from millrace.sources.grids import explode_grid_cells
from millrace.sources.images import parse_images
from millrace.sources.mixed_images import parse_mixed_images
from millrace.sources.postings import parse_postings
from millrace.sources.quarantine import (
    get_valid_rows,
    get_invalid_rows,
    require_valid_rows,
    quarantine_invalid_rows,
)


def load_articles(
    lines: DataFrame,
    output: str,
    *,
    opening: int = articles.PREFIX_LENGTH,
    closing: int = articles.SUFFIX_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """Load a dump with one article per line."""
    return quarantine_invalid_rows(
        articles.parse_articles(lines, opening, closing), f"{output}/articles", strict
    )


def load_postings(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Load an export of questions and answers."""
    return quarantine_invalid_rows(parse_postings(lines), f"{output}/postings", strict)


def load_posts(pages: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Load pages of JSON posts."""
    return quarantine_invalid_rows(parse_posts(pages), f"{output}/posts", strict)


def load_images(files: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Decode PNG files into one row per pixel."""
    pixels = quarantine_invalid_rows(parse_images(files), f"{output}/pixels", strict)
    return pixels.withColumns(unpack("argb")).select(
        "file_id", "x", "y", "width", "height", *RGBA
    )


def load_mixed_images(
    files: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Decode JPEG, PNG, GIF and BMP files into one row per pixel.

    All columns except ``file_bytes`` are preserved to identify each pixel's source file.
    """
    return quarantine_invalid_rows(
        parse_mixed_images(files), f"{output}/pixels", strict
    )


def load_grids(terrains: DataFrame, output: str) -> DataFrame:
    """Explode text grids into one row per ground cell."""
    return store(explode_grid_cells(terrains), f"{output}/cells")


def load_wide_csv(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Load a wide CSV using a schema derived from its header, and profile the stored columns."""
    header = wide_csv.read_header(lines)
    parsed = wide_csv.parse_rows(lines, header)
    if strict:
        require_valid_rows(parsed)
    # Write invalid rows separately because header names could collide with the quarantine columns.
    store(get_invalid_rows(parsed).drop("cells"), f"{output}/quarantine")
    wide_df = store(
        wide_csv.to_wide_table(get_valid_rows(parsed), header), f"{output}/table"
    )

    stats = _compute_column_stats(wide_df)
    cols_with_nulls = [
        header.names[index] for index, row in stats.items() if row.filled < row.size
    ]
    if cols_with_nulls:
        raise VerificationError(f"the stored table holds nulls in {cols_with_nulls}")
    row_count = stats[0].size if stats else 0
    profile = [(0, header.names[0], "string", row_count, None, None, None)]
    for index, name in enumerate(header.names[1:], start=1):
        total, min_value, max_value = (
            stats[index][-3:] if row_count else (None, None, None)
        )
        profile.append((index, name, "double", row_count, total, min_value, max_value))
    schema = (
        "column_no int, column_name string, data_type string, respondents bigint, "
        "total double, smallest double, largest double"
    )
    return create_small_dataframe(lines.sparkSession, profile, schema)


def _compute_column_stats(df: DataFrame) -> dict[int, Row]:
    """Return stats by column index. Unpivoting keeps the plan small for hundreds of columns."""
    id_col, *numeric_cols = map(wide_csv.quoted, df.columns)
    values_sql = ", ".join([f"double(length({id_col}))", *numeric_cols])
    agg_exprs = ("count(*) AS size", "count(v) AS filled", "sum(v)", "min(v)", "max(v)")
    arrays = df.selectExpr(f"array({values_sql}) AS row")
    cells = arrays.selectExpr("posexplode_outer(row) AS (place, v)")
    return {
        row.place: row
        for row in cells.groupBy("place").agg(*map(expr, agg_exprs)).collect()
    }
