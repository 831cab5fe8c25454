"""Jobs that build an inverted index or update one incrementally as articles are revised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from millrace.defaults import TERMS
from millrace.operators.terms import index_entries, with_mentions
from millrace.plans.lineage import checkpoint
from millrace.plans.storage import store
from millrace.sinks.keyed_table import DELETED, KeyedTable
from millrace.sources.articles import parse_articles
from millrace.sources.quarantine import get_valid_rows

# Approximate number of write tasks per term; rebalancing adjusts it to the data size.
_SALTS_PER_TERM = 16


def build_index(
    lines: DataFrame, output: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Write an inverted index of articles, partitioned by term."""
    entries = index_entries(with_mentions(get_valid_rows(parse_articles(lines)), terms))
    # Unlike repartition, the rebalance hint splits skewed partitions and coalesces small ones.
    salted = entries.withColumn("lane", pmod(F.hash("line_no"), _SALTS_PER_TERM))
    return store(
        salted.hint("rebalance", "term", "lane").drop("lane"), f"{output}/index", "term"
    )


def merge_into_index(
    lines: DataFrame, output: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Upsert a batch of dump lines into the index, keeping the latest revision of each title.

    Every title also has a sentinel entry with an empty term. It tracks the current revision even
    if that revision mentions no terms, so stale or replayed batches have no effect.
    """
    schema = "term string, title string, line_no bigint"
    index = KeyedTable(
        lines.sparkSession, f"{output}/current-index", schema, ["title", "term"]
    )
    mentions = with_mentions(get_valid_rows(parse_articles(lines)), terms)
    incoming = mentions.groupBy("title").agg(expr("max(struct(line_no, terms)) AS new"))
    incoming = checkpoint(incoming)
    existing = index.read(matching=incoming.select("title")).groupBy("title")
    old_revision_expr = (
        "struct(max(line_no) AS line_no, collect_list(term) AS terms) AS old"
    )
    existing = existing.agg(expr(old_revision_expr))
    changes = (
        incoming.join(existing, "title", "left")
        .filter("old IS NULL OR new.line_no > old.line_no")
        .selectExpr(
            "title", "new.line_no", "array_append(new.terms, '') AS kept", "old.terms"
        )
        .selectExpr("*", "explode(array_union(kept, coalesce(terms, kept))) AS term")
        .selectExpr(
            "term", "title", "line_no", f"NOT array_contains(kept, term) AS {DELETED}"
        )
    )
    index.upsert(changes)
    return index.read().filter("term != ''")
