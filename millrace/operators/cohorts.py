"""Aggregation of a wide-format time-use survey into mean hours per cohort."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, raise_error
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from millrace.errors import InputError
from millrace.functions.columns import constant
from millrace.functions.numbers import recode
from millrace.operators.ordering import rank_top_k
from millrace.sources.wide_csv import (
    Header,
    build_cell_range_sql,
    quoted,
    sum_cell_ranges,
)

ActivityCategories = Mapping[str, tuple[str, ...]]

# Activity code prefixes by category. A column belongs to the first category it matches.
ACTIVITY_CATEGORIES: ActivityCategories = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": tuple(f"t{major:02d}" for major in (*range(2, 17), 18)),
}

# Maps each cohort label column to (source column, code ranges by label, default label).
LABEL_RULES = {
    "working": ("telfs", {"working": (1, 2)}, "not working"),
    "sex": ("tesex", {"male": (1, 1)}, "female"),
    "age": ("teage", {"young": (15, 22), "active": (23, 55)}, "elder"),
}
COHORT_COUNT = 2 * 2 * 3

# Status codes above this value are outside the labour force.
LAST_EMPLOYABLE_STATUS = 4

# Schema shared by respondent summaries and cohort means.
COHORT_SCHEMA = StructType(
    [StructField(name, StringType(), nullable=False) for name in LABEL_RULES]
    + [StructField(name, DoubleType(), nullable=False) for name in ACTIVITY_CATEGORIES]
)


def classify_columns(
    header: Header, categories: ActivityCategories = ACTIVITY_CATEGORIES
) -> list[str | None]:
    """Return each column's activity category, or None. The first column is the respondent ID."""
    return [None] + [
        next(
            (
                category
                for category, prefixes in categories.items()
                if name.startswith(prefixes)
            ),
            None,
        )
        for name in header.names[1:]
    ]


def columns_by_category(
    header: Header, categories: ActivityCategories = ACTIVITY_CATEGORIES
) -> dict[str, list[str]]:
    """Return the column names in each activity category."""
    column_categories = classify_columns(header, categories)
    return {
        category: [
            name
            for name, assigned in zip(header.names, column_categories)
            if assigned == category
        ]
        for category in categories
    }


def unpivot_activities(
    df: DataFrame, header: Header, categories: ActivityCategories = ACTIVITY_CATEGORIES
) -> DataFrame:
    """Unpivot to one row per respondent and categorized activity with non-zero minutes."""
    header.require_distinct()
    position = col("place")
    return (
        df.selectExpr("*", f"{build_cell_range_sql(0, 1)} AS case_id")
        .selectExpr(
            "line_no", "case_id", "posexplode(split(cells, ',')) AS (place, cell)"
        )
        .filter("cell != '0'")
        .select(
            "line_no",
            constant(header.names, "array<string>")[position].alias("activity"),
            "case_id",
            constant(classify_columns(header, categories), "array<string>")[
                position
            ].alias("family"),
            expr("try_cast(cell AS double) AS minutes"),
        )
        .filter("family IS NOT NULL AND minutes != 0")
    )


def hours_by_category(
    header: Header, categories: ActivityCategories = ACTIVITY_CATEGORIES
) -> dict[str, Column]:
    """Return each category's total hours from ``cells``; 0 for a category with no columns."""
    ranges: dict[str | None, list[tuple[int, int]]] = {
        category: [] for category in (None, *categories)
    }
    start = 0
    for category, run in groupby(classify_columns(header, categories)):
        length = len(list(run))
        ranges[category].append((start, length))
        start += length
    return {category: sum_cell_ranges(ranges[category]) / 60 for category in categories}


def cohort_labels(header: Header) -> dict[str, Column]:
    """Derive the ``working``, ``sex`` and ``age`` label columns from ``cells``."""
    return {
        label: recode(header.number(code_col), ranges, default)
        for label, (code_col, ranges, default) in LABEL_RULES.items()
    }


def describe_respondents(df: DataFrame, header: Header) -> DataFrame:
    """Replace ``cells`` with ``case_id``, cohort labels, hours per category and ``employable``."""
    columns = {
        "case_id": expr(build_cell_range_sql(0, 1)),
        **cohort_labels(header),
        **hours_by_category(header),
        "employable": header.number("telfs") <= LAST_EMPLOYABLE_STATUS,
    }
    return df.withColumns(columns).drop("cells")


def filter_employable(respondents: DataFrame) -> DataFrame:
    """Keep respondents in the labour force, producing the summary used for cohort aggregation."""
    return respondents.filter("employable").drop("employable")


def cohort_means(summary: DataFrame) -> DataFrame:
    """Compute mean hours per cohort and category, rounded half away from zero to one decimal."""
    return summary.groupBy(*LABEL_RULES).agg(
        *(expr(_rounded_mean_sql(category)) for category in ACTIVITY_CATEGORIES)
    )


def rank_cohorts(means: DataFrame) -> DataFrame:
    """Sort and rank the cohorts by their labels."""
    return rank_top_k(means, list(LABEL_RULES), COHORT_COUNT)


def cohort_means_query(view: str) -> str:
    """Build the Spark SQL query for the ranked cohort means of the summary in ``view``."""
    labels = ", ".join(LABEL_RULES)
    return (
        f"SELECT {labels}, {', '.join(map(_rounded_mean_sql, ACTIVITY_CATEGORIES))}, "
        f"row_number() OVER (ORDER BY {labels}) AS rank "
        f"FROM {quoted(view)} GROUP BY {labels} ORDER BY {labels}"
    )


def cohort_means_from_view(summary: DataFrame, view: str) -> DataFrame:
    """Register the summary as the temporary view ``view`` and run the cohort query on it."""
    summary.createOrReplaceTempView(quoted(view))
    return summary.sparkSession.sql(cohort_means_query(view))


def cohort_means_typed(summary: DataFrame) -> DataFrame:
    """Run :func:`cohort_means`, enforcing :data:`COHORT_SCHEMA` on both input and output."""
    return enforce_schema(
        cohort_means(enforce_schema(summary, COHORT_SCHEMA)), COHORT_SCHEMA
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` by name and validate their types.

    Unlike ``DataFrame.to``, this never casts or adds missing fields. A null in a non-nullable
    field fails the query at execution time.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual_types:
            raise InputError(f"the field {field.name} is missing")
        if actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise InputError(f"the field {field.name} is {actual}, not {expected}")
    return df.select(*(_enforce_nullability(field) for field in schema))


def _enforce_nullability(field: StructField) -> Column:
    value = col(quoted(field.name))
    if field.nullable:
        return value
    return coalesce(value, raise_error(f"the field {field.name} is null")).alias(
        field.name
    )


def _rounded_mean_sql(hours: str) -> str:
    """Build SQL for a mean whose rounding does not depend on partitioning.

    Hours are converted back to minutes, accurate to 14 significant digits in a double, and summed
    as decimals. A tenth of an hour is six minutes, so adding three per respondent before dividing
    rounds half away from zero. Values that could overflow a decimal are summed separately as
    doubles, so a single outlier cannot fail the job.
    """
    minutes = f"({hours} * 60)"
    minutes_str = f"if({minutes} = rint({minutes}), string({minutes}), format_string('%.13e', {minutes}))"
    decimal_sum = (
        f"sum(CAST(if(abs({minutes}) < 1e9, {minutes_str}, '0') AS decimal(38, 18)))"
    )
    outlier_sum = f"sum(if(abs({minutes}) < 1e9, NULL, {minutes}))"
    tenths = f"(floor(abs({decimal_sum})) + 3 * count(*)) DIV (6 * count(*))"
    exact_mean = f"int(sign({decimal_sum})) * ({tenths}) / 10D"
    return f"coalesce(round(({outlier_sum} + {decimal_sum}) / count(*) / 60, 1), {exact_mean}) AS {hours}"
