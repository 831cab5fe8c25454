"""Term mention counts, rankings and inverted indexes over articles.

Text is tokenized once, by :func:`with_mentions`. Downstream operators use its ``terms`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from millrace.defaults import TERMS
from millrace.functions.text import find_matching_terms, term_array, term_index, tokens
from millrace.operators.ordering import rank_top_k
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import join_lookup


def with_mentions(articles: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Replace ``text`` with ``terms``, an array of the terms that occur in it as whole tokens."""
    return articles.withColumn("terms", find_matching_terms("text", terms)).drop("text")


def with_mentions_ignore_case(
    articles: DataFrame, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Apply :func:`with_mentions` and add case-insensitive matches as ``lowered_terms``."""
    lowered_terms = find_matching_terms("text", terms, ignore_case=True)
    return with_mentions(articles.withColumn("lowered_terms", lowered_terms), terms)


def count_mentions(mentions: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Return ``term, articles`` for every term, including terms with a count of zero.

    Each task shuffles a single row of partial counts.
    """
    return _count_per_term(
        mentions, terms, articles=[array_contains("terms", term) for term in terms]
    )


def count_mentions_ignore_case(
    mentions: DataFrame, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Count case-insensitive (``articles``) and exact (``exact_articles``) matches per ``term``."""
    return _count_per_term(
        mentions,
        terms,
        articles=[array_contains("lowered_terms", lower(lit(term))) for term in terms],
        exact_articles=[array_contains("terms", term) for term in terms],
    )


def rank_terms(
    counts: DataFrame,
    terms: Sequence[str] = TERMS,
    by: str = "articles",
    name: str = "rank",
) -> DataFrame:
    """Rank one row per term by descending count, breaking ties in favor of the later term."""
    return rank_top_k(
        counts, [desc(by), term_index("term", terms).desc()], len(terms), name
    )


def index_entries(mentions: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``term`` and article, avoiding unbounded arrays."""
    return mentions.selectExpr("explode(terms) AS term", "* EXCEPT (terms)")


def count_articles_per_term(index: DataFrame, name: str = "articles") -> DataFrame:
    """Count the articles for each term in an inverted index."""
    return index.groupBy("term").agg(count("*").alias(name))


def with_term_article_counts(
    index: DataFrame, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Filter the index to ``terms`` and add each term's article count as ``term_articles``."""
    entries = index.filter(col("term").isin(*terms))
    # Safe to broadcast: the counts have at most one row per term.
    return entries.join(
        broadcast(count_articles_per_term(entries, "term_articles")), "term"
    )


def compute_term_overlap(
    mentions: DataFrame, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Compute the intersection, difference and union sizes of each term pair's article sets.

    Articles are pre-aggregated by their set of terms. Each term then sums one co-occurrence count
    per other term, so no pairs are generated until the final matrix is exploded into rows.
    """
    vocabulary = term_array(terms)
    # Add a zero-count set of all terms so that every term gets a row in the matrix.
    placeholder = mentions.sparkSession.sql("SELECT 0L AS count").withColumn(
        "terms", vocabulary
    )
    term_sets = (
        mentions.groupBy(sort_array("terms").alias("terms"))
        .count()
        .unionByName(placeholder)
    )
    weight = col("count")
    cooccurrences = array(
        *(F.sum(when(array_contains("terms", term), weight)) for term in terms)
    )
    matrix = (
        term_sets.withColumn("term_a", explode("terms"))
        .groupBy("term_a")
        .agg(F.sum(weight).alias("n_a"), cooccurrences.alias("shared"))
    )
    matrix = rank_top_k(matrix, [term_index("term_a", terms)], len(terms), "row")
    full_window = Window.orderBy("row").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        matrix.withColumn("sizes", collect_list("n_a").over(full_window))
        .select("*", posexplode(vocabulary).alias("b", "term_b"))
        .filter("b >= row")
        .selectExpr(
            "term_a",
            "term_b",
            "shared[b] AS n_both",
            "n_a - shared[b] AS n_only_a",
            "sizes[b] - shared[b] AS n_only_b",
            "n_a + sizes[b] - shared[b] AS n_either",
        )
    )


def rank_vocabulary(articles: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``term, articles, rank`` for each mentioned ``word`` in ``words``; ties share a rank.

    Tokens are aggregated before the vocabulary join, so frequent tokens cannot skew it. Ranks are
    computed from a histogram of the counts, which stays small: m mentions produce fewer than
    sqrt(2m) distinct counts.
    """
    mentions = articles.select(explode(array_distinct(tokens("text"))).alias("term"))
    terms = words.selectExpr("word AS term").filter("term != ''")
    counts = checkpoint(count_articles_per_term(mentions).join(terms, "term", "semi"))
    preceding_window = Window.orderBy(desc("articles")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum(count("*")).over(preceding_window)) + 1
    ranks = counts.groupBy("articles").agg(rank.alias("rank"))
    return join_lookup(counts, ranks, ["articles"]).select("term", "articles", "rank")


def _count_per_term(
    mentions: DataFrame, terms: Sequence[str], **conditions: list[Column]
) -> DataFrame:
    count_exprs = [
        array(*map(count_if, exprs)).alias(name) for name, exprs in conditions.items()
    ]
    totals = mentions.agg(*count_exprs).withColumn("term", term_array(terms))
    return totals.select(inline(arrays_zip("term", *conditions)))
