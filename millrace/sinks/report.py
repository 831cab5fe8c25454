"""Write the fixed-width text report on question clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from millrace.plans.storage import write_text

# Report format: title, column header and separator, then one line per group with its median
# score, term, percentage and size.
HEADING = (" Median  Subject           Share         Threads", "-" * 48)
LINE_FORMAT = "%7d  %-17s (%-5.1f%%)      %7d"


def with_report_line(profile: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted from ``median_score, term, percent, questions``."""
    line = format_string(LINE_FORMAT, "median_score", "term", "percent", "questions")
    return profile.withColumn("line", line)


def write_report(profile: DataFrame, path: str, title: str) -> None:
    """Write one text file in ``rank`` order. ``profile`` has a row per cluster or per term."""
    lines = sorted(with_report_line(profile).select("rank", "line").collect())
    report = [title, *HEADING, *(row.line for row in lines), ""]
    write_text(profile.sparkSession, path, "\n".join(report))
