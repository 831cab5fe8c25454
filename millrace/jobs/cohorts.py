"""Jobs that compute mean daily hours of needs, work and leisure per cohort from a wide CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from millrace.operators import cohorts
from millrace.plans.storage import store, write_text
from millrace.sources.quarantine import get_valid_rows, quarantine_invalid_rows
from millrace.sources.wide_csv import Header, parse_rows, read_header

PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


def list_activities(lines: DataFrame, output: str) -> DataFrame:
    """Write non-zero activity minutes in long format, and list the columns in each category."""
    header = read_header(lines)
    activities = cohorts.unpivot_activities(
        get_valid_rows(parse_rows(lines, header)), header
    )
    categories = cohorts.columns_by_category(header)
    report = "".join(
        f"{category}: {' '.join(cols)}\n" for category, cols in categories.items()
    )
    write_text(lines.sparkSession, f"{output}/families.txt", report)
    return store(activities, f"{output}/activities")


def summarize_respondents(
    lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Write each respondent's cohort and daily hours; return respondents in the labour force."""
    return _build_summary(lines, read_header(lines), output, strict)


def cohort_report(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Write the sorted cohort means, with CSV previews of the input and the summary."""
    spark = lines.sparkSession
    header = read_header(lines)
    summary = _build_summary(lines, header, output, strict)
    input_preview = (
        get_valid_rows(parse_rows(lines, header)).select("cells").take(PREVIEW_ROWS)
    )
    previews = {
        "input": [header.schema.names, *input_preview],
        "summary": [summary.columns, *summary.take(PREVIEW_ROWS)],
    }
    for name, rows in previews.items():
        path = f"{output}/{name}-preview.csv"
        write_text(spark, path, "".join(",".join(map(str, row)) + "\n" for row in rows))
        log.info("%d rows of the %s are in %s", len(rows) - 1, name, path)
    return store(
        cohorts.rank_cohorts(cohorts.cohort_means(summary)), f"{output}/cohorts"
    )


def _build_summary(
    lines: DataFrame, header: Header, output: str, strict: bool
) -> DataFrame:
    respondents = cohorts.describe_respondents(parse_rows(lines, header), header)
    return cohorts.filter_employable(
        quarantine_invalid_rows(respondents, f"{output}/respondents", strict)
    )
