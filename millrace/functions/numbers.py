"""Column expressions for numeric validation, parsing, recoding and vector distances."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    forall,
    lit,
    sqrt,
    trim,
    when,
    zip_with,
)

from millrace.functions.columns import ColumnOrName, to_column

# Matches user-entered numbers, including partial forms such as "68." and ".5".
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not NaN or infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def parse_number(text: ColumnOrName) -> Column:
    """Trim spaces and parse the text as a double, returning NaN for null or non-numeric input."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double")).otherwise(
        math.nan
    )


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = to_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def recode(
    code: ColumnOrName, ranges: Mapping[str, tuple[int, int]], default: str
) -> Column:
    """Truncate a code to an integer and return the label of the first matching inclusive range."""
    int_code = to_column(code).try_cast("bigint")
    labels = (
        when(int_code.between(low, high), label)
        for label, (low, high) in ranges.items()
    )
    return coalesce(*labels, lit(default))


def is_valid_vector(vector: ColumnOrName, size: int) -> Column:
    """Check whether an array contains exactly ``size`` elements, all finite."""
    return (array_size(vector) == size) & forall(vector, is_finite)


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance in double precision; null if array sizes differ."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two arrays."""
    return sqrt(squared_distance(left, right))
