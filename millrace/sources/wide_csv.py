"""Parse unquoted CSV with a header, one ID column and any number of numeric columns.

Each validated row is kept as a single ``cells`` string. This keeps query plans small however wide
the file is, and only the cells that a job uses are extracted and cast to numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StringType, StructType

from millrace.errors import InputError
from millrace.plans.lineage import evaluate_once
from millrace.sources.quarantine import build_error_columns

# Possessive quantifiers prevent backtracking and recursion on very wide lines.
_ROW_PATTERN = r"\A[^,]*+(?:,[+-]?+[0-9]++(?:\.[0-9]++)?+)*+\z"


@dataclass(frozen=True)
class Header:
    """The original column names and the line number of a CSV header."""

    names: tuple[str, ...]
    line_no: int = -1

    @property
    def schema(self) -> StructType:
        """A string column followed by doubles. Empty and duplicate names get an index suffix."""
        schema, used_names = StructType(), {""}
        for i, name in enumerate(self.names):
            while name.lower() in used_names:
                name = f"{name}_{i}"
            used_names.add(name.lower())
            schema.add(name, DoubleType() if i else StringType())
        return schema

    def number(self, name: str) -> Column:
        """Extract the numeric column ``name`` from ``cells`` as a double."""
        if name not in self.names[1:]:
            raise InputError(f"the header lacks the column {name}")
        # Use try_cast: Spark may evaluate a predicate on this value before dropping malformed rows.
        return expr(
            f"try_cast({build_cell_range_sql(self.names.index(name, 1), 1)} AS double)"
        )

    def require_distinct(self) -> None:
        """Raise :class:`InputError` if the header has duplicate column names."""
        duplicates = [name for name, count in Counter(self.names).items() if count > 1]
        if duplicates:
            raise InputError(f"the header names columns more than once: {duplicates}")


def read_header(lines: DataFrame) -> Header:
    """Read the header from the line with the lowest ``line_no``.

    Looking up the line number first avoids scanning all the text.
    """
    first_row = lines.select("line_no").orderBy("line_no").first()
    if first_row is None:
        raise InputError("the file has no header")
    (header,) = lines.filter(f"line_no = {first_row.line_no}").select("line").collect()
    return Header(tuple(header.line.split(",")), first_row.line_no)


def parse_rows(lines: DataFrame, header: Header) -> DataFrame:
    """Parse all lines except the header into ``line_no, cells, problem, raw``."""
    comma_count_sql = "octet_length(line) - octet_length(replace(line, ','))"
    is_valid_sql = f"{comma_count_sql} = {len(header.names) - 1} AND {_collapse_zero_runs('line')} RLIKE r'{_ROW_PATTERN}'"
    df = evaluate_once(
        lines.filter(f"line_no != {header.line_no}"), valid=expr(is_valid_sql)
    )
    error_reason = expr("if(valid, NULL, 'malformed row')")
    cells = expr("if(valid, line, NULL) AS cells")
    return df.select("line_no", cells, *build_error_columns(error_reason, "line"))


def build_cell_range_sql(start: int, length: int) -> str:
    """Build SQL for the text of ``length`` values in ``cells``, from zero-based index ``start``."""
    return f"substring_index(substring_index(cells, ',', {start + length}), ',', -{length})"


def sum_cell_ranges(ranges: Sequence[tuple[int, int]]) -> Column:
    """Sum a row's ``cells`` over any number of ``(start, length)`` ranges."""
    ranges_sql = ", ".join(
        ["'0'", *(build_cell_range_sql(*cell_range) for cell_range in ranges)]
    )
    cells_sql = _collapse_zero_runs(f"concat_ws(',', {ranges_sql})")
    numbers_sql = f"try_cast(split({cells_sql}, ',') AS array<double>)"
    return expr(f"aggregate({numbers_sql}, 0D, (total, number) -> total + number)")


def to_wide_table(df: DataFrame, header: Header) -> DataFrame:
    """Expand ``cells`` into a wide table with the header's schema."""
    id_col, *value_cols = map(quoted, header.schema.names)
    numbers_sql = f"try_cast(split(substring_index(cells, ',', -{len(value_cols)}), ',') AS array<double>)"
    return evaluate_once(df, numbers=expr(numbers_sql)).selectExpr(
        f"{build_cell_range_sql(0, 1)} AS {id_col}",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(value_cols)),
    )


def from_wide_table(wide_df: DataFrame) -> tuple[DataFrame, Header]:
    """Pack a wide table from a non-CSV source into ``cells``; the inverse of :func:`to_wide_table`.

    The query fails on a null value, or on a comma in the first column.
    """
    string_exprs = [f"string({quoted(name)})" for name in wide_df.columns]
    df = evaluate_once(
        wide_df, _cells=expr(f"array_compact(array({', '.join(string_exprs)}))")
    )
    is_valid_sql = (
        f"size(_cells) = {len(string_exprs)} AND NOT contains(_cells[0], ',')"
    )
    cells_sql = f"if({is_valid_sql}, array_join(_cells, ','), raise_error('not a row of plain cells')) AS cells"
    return df.selectExpr(cells_sql), Header(tuple(wide_df.columns))


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _collapse_zero_runs(cells_sql: str) -> str:
    """Build SQL that drops most consecutive zero cells, which is far cheaper than parsing each."""
    return f"replace(replace({cells_sql}, ',0,0,0,0,0,0,0,0,', ','), ',0,0,', ',')"
