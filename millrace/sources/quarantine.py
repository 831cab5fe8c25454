"""Flag and quarantine invalid input rows.

Parsers keep every input row and add two columns: ``problem`` holds the error reason and ``raw``
holds the original input. Both are null for a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from millrace.errors import InputError
from millrace.functions.columns import ColumnOrName, to_column
from millrace.plans.storage import store_apart

_MAX_PREVIEW_CHARS = 300


def build_error_columns(error_reason: Column, raw: ColumnOrName) -> list[Column]:
    """Build the ``problem`` and ``raw`` columns for a parser's output."""
    return [
        error_reason.alias("problem"),
        when(error_reason.isNotNull(), to_column(raw)).alias("raw"),
    ]


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without the error columns."""
    return parsed.filter("problem IS NULL").drop("problem", "raw")


def get_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows."""
    return parsed.filter("problem IS NOT NULL")


def require_valid_rows(parsed: DataFrame) -> None:
    """Raise :class:`InputError` with an example if any row is invalid."""
    for row in get_invalid_rows(parsed).take(1):
        non_null_fields = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        raise InputError(
            f"{non_null_fields.pop('problem')}: {non_null_fields!r:.{_MAX_PREVIEW_CHARS}}"
        )


def quarantine_invalid_rows(
    parsed: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write valid and invalid rows to separate partitions, and return the stored valid rows.

    The ``verdict=accepted`` and ``verdict=quarantined`` partitions of ``output_dir`` are written in
    one pass. In strict mode an invalid row raises an error instead, before anything is written.
    """
    if strict:
        require_valid_rows(parsed)
    classified = parsed.selectExpr(
        "*", "if(problem IS NULL, 'accepted', 'quarantined') AS verdict"
    )
    stored = store_apart(classified, output_dir, "verdict")
    return stored.filter("verdict = 'accepted'").drop("verdict", "problem", "raw")
