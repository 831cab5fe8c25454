"""Parse questions and answers exported as headerless, unquoted CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split, when

from millrace.plans.lineage import evaluate_once
from millrace.sources.quarantine import build_error_columns

# The leading integer fields of a line, in order. An optional tag follows them.
_INTEGER_FIELDS = {
    "posting_type": "int",
    "id": "bigint",
    "accepted_answer": "bigint",
    "parent_id": "bigint",
    "score": "int",
}
_INTEGER_PATTERN = "(?:[+-]?[0-9]++)"
_LINE_PREFIX_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN}?,{_INTEGER_PATTERN}?,{_INTEGER_PATTERN}(?:,|\z)"


def parse_postings(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, keeping ``line_no`` and adding ``problem`` and ``raw``.

    Lines are validated with a regex first because a cast alone would accept padded numbers.
    Fields after the tag are ignored.
    """
    split_expr = when(col("line").rlike(_LINE_PREFIX_PATTERN), split("line", ","))
    fields = evaluate_once(lines, fields=split_expr)
    integer_cols = {
        name: expr(f"try_cast(nullif(fields[{i}], '') AS {data_type})")
        for i, (name, data_type) in enumerate(_INTEGER_FIELDS.items())
    }
    overflow_sql = " OR ".join(
        f"({name} IS NULL AND fields[{i}] != '')"
        for i, name in enumerate(_INTEGER_FIELDS)
    )
    error_reason = expr(
        f"CASE WHEN fields IS NULL THEN 'malformed posting' WHEN {overflow_sql} THEN 'overflow' END"
    )
    return evaluate_once(fields, **integer_cols).select(
        "line_no",
        *_INTEGER_FIELDS,
        expr(f"nullif(get(fields, {len(_INTEGER_FIELDS)}), '') AS tag"),
        *build_error_columns(error_reason, "line"),
    )
