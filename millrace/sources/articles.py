"""Parse an encyclopedia dump with one article per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import instr, least, length, substring, when

from millrace.sources.quarantine import get_valid_rows, build_error_columns

# Line format: fixed-width prefix, title, delimiter, text, fixed-width suffix.
PREFIX_LENGTH = 14
TITLE_TEXT_DELIMITER = "</title><text>"
SUFFIX_LENGTH = 16


def parse_articles(
    lines: DataFrame,
    prefix_length: int = PREFIX_LENGTH,
    suffix_length: int = SUFFIX_LENGTH,
) -> DataFrame:
    """Split each line on its first delimiter into ``line_no, title, text, problem, raw``.

    The format is not real XML: nothing is unescaped, and the prefix and suffix are stripped
    without validation.
    """
    if min(prefix_length, suffix_length) < 0:
        raise ValueError("the dropped widths cannot be negative")
    delimiter_pos = instr("line", TITLE_TEXT_DELIMITER)
    title_length = delimiter_pos - (prefix_length + 1)
    text_length = (
        length("line") - delimiter_pos - (len(TITLE_TEXT_DELIMITER) - 1 + suffix_length)
    )
    is_valid = least(title_length, text_length) >= 0
    return lines.select(
        "line_no",
        when(is_valid, substring("line", prefix_length + 1, title_length)).alias(
            "title"
        ),
        when(
            is_valid,
            substring("line", delimiter_pos + len(TITLE_TEXT_DELIMITER), text_length),
        ).alias("text"),
        *build_error_columns(
            when(is_valid, None).otherwise("malformed article"), "line"
        ),
    )


def distinct_titles(lines: DataFrame) -> DataFrame:
    """Return the distinct ``title`` values of the valid articles in a dump."""
    return get_valid_rows(parse_articles(lines)).select("title").distinct()
