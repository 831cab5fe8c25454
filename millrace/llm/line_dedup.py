"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName, to_column
from millrace.llm.columns import document_key, wrap_rows_with_key
from millrace.plans.skew import broadcast_if_small, join_lookup

_TRIM_CHARACTERS = " \t\r"


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def boilerplate_report(
    docs: DataFrame,
    host: ColumnOrName = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` without boilerplate, ``n_lines`` and ``n_removed``.

    A line is boilerplate for a host if it appears on more than ``max_ratio`` of the host's pages
    and on at least ``min_pages``, which protects small hosts. Every row, including duplicates, is
    a page, and a line counts at most once per page. Pages with a null host are grouped as one host.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines and line order are preserved. A null text has no lines and stays null.
    """
    cleaned = _remove_boilerplate_lines(docs, to_column(host), max_ratio, min_pages)
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_boilerplate(
    docs: DataFrame,
    host: ColumnOrName = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Clean ``docs`` as in :func:`boilerplate_report` and drop pages that were all boilerplate.

    Pages that were already null or blank are kept.
    """
    cleaned = _remove_boilerplate_lines(docs, to_column(host), max_ratio, min_pages)
    has_content = btrim("text", lit(_TRIM_CHARACTERS + "\n")) != ""
    filtered = cleaned.filter((col("n_removed") == 0) | has_content)
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_boilerplate_lines(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    key = document_key(host)
    pages = docs.select(key, struct(host.alias("host")).alias("site"), "text")
    lines = pages.select(
        "key", "site", posexplode(_hash_lines()).alias("place", "line")
    )
    frequent_lines = _find_frequent_lines(pages, max_ratio, min_pages)
    removals = join_lookup(
        lines.filter("line IS NOT NULL"), frequent_lines, ["line", "site"], "semi"
    )
    removals = removals.groupBy("key").agg(collect_set("place").alias("removed"))

    joined = wrap_rows_with_key(docs, key).join(
        broadcast_if_small(removals), "key", "left"
    )
    joined = joined.withColumn("lines", split("row.text", "\n"))
    kept_indices = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    clean_text = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    return joined.select(
        "row",
        when(col("removed").isNull(), col("row.text"))
        .otherwise(clean_text)
        .alias("text"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
    )


def _hash_lines() -> Column:
    """Hash each trimmed line of the text, returning null for blank lines."""
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARACTERS))
    )
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    distinct_hashes = explode(array_compact(array_distinct(_hash_lines())))
    counts = (
        pages.select("site", distinct_hashes.alias("line"))
        .groupBy("line", "site")
        .count()
    )
    totals = pages.groupBy("site").agg(count("*").alias("pages"))
    repeated = counts.filter(col("count") >= min_pages).join(
        broadcast_if_small(totals), "site"
    )
    return repeated.filter(col("count") / col("pages") > max_ratio).select(
        "line", "site"
    )
