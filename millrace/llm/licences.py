"""Licence detection for a file tree, using each file's own notice or the nearest licence file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join
on terms. Inheritance joins each folder's ancestors to the folders that contain a licence file.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.functions.columns import constant
from millrace.llm.licence_templates import LICENCE_KEYWORDS, RIGHTS_RESERVED, TEMPLATES
from millrace.plans.lineage import (
    checkpoint_and_aggregate,
    evaluate_once,
    stage_as_parquet,
)
from millrace.plans.skew import broadcast_if_small, join_lookup

_TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"
_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(md|rst|txt|lesser))?\z"
)
# A line with no letters or digits ends a paragraph, even inside a comment block.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|\. (?=\p{L})"

# Out-of-vocabulary terms get the IDF of a term found in one in seven templates: high enough to
# separate prose from notices, but low enough that a copyright holder's name won't prevent a match.
_UNKNOWN_TERM_IDF = 3.0


def scan_licences(
    files: DataFrame,
    templates: DataFrame | None = None,
    cues: Sequence[str] = LICENCE_KEYWORDS,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect the licence for each row of ``files`` (``doc_id``, ``path``, ``text``).

    Every sentence and paragraph containing a keyword from ``cues``, anywhere in the file, is
    compared with ``templates`` (``licence``, ``text``; defaults to common public licences), as is
    the full text of a licence file such as ``LICENSE`` or ``COPYING``. The match with the largest
    TF-IDF dot product is selected, but a grant always takes precedence over "all rights reserved".
    A file with no match inherits from the recognized licence file in its nearest ancestor folder.
    Ties are broken by licence name, then by path.

    Returns ``doc_id``, ``path``, ``licence``, ``similarity``, ``inherited`` and ``found_in`` (the
    path of the file that declares the licence). If no licence is found, ``inherited`` is false and
    the other result columns are null. A file with null or empty text can only inherit; one with a
    null path neither inherits nor propagates a licence. Rows with the same id and path are treated
    as one file and all get the same result.
    """
    if templates is None:
        template_rows = [
            {"licence": licence, "text": text} for licence, text in TEMPLATES
        ]
        template_array = constant(
            template_rows, "array<struct<licence: string, text: string>>"
        )
        templates = files.sparkSession.range(1, numPartitions=1).select(
            inline(template_array)
        )
    files = files.select(struct("doc_id", "path").alias("file"), "text")
    direct_matches = stage_as_parquet(
        _find_best_matches(_extract_passages(files, cues), templates, min_similarity),
        "licences",
    )

    file_folders = files.select("file", _folder(col("file.path")).alias("folder"))
    inherited = _resolve_inherited_licences(
        file_folders.select("folder").distinct(), direct_matches
    )
    joined = join_lookup(file_folders, inherited, ["folder"], "left").join(
        direct_matches, "file", "left"
    )
    match = coalesce("match", "above")
    return joined.select(
        "file.*",
        match["licence"].alias("licence"),
        match["similarity"].alias("similarity"),
        (col("match").isNull() & col("above").isNotNull()).alias("inherited"),
        match["found_in"].alias("found_in"),
    )


def _extract_passages(files: DataFrame, cues: Sequence[str]) -> DataFrame:
    def contains_keyword(text: Column) -> Column:
        return functools.reduce(
            operator.or_, (text.contains(keyword) for keyword in cues)
        )

    is_licence_file = col("file.path").rlike(_LICENCE_FILE_PATTERN)
    text = col("lowered")
    passages = concat(
        split(text, _SENTENCE_BREAK_PATTERN), split(text, _PARAGRAPH_BREAK_PATTERN)
    )
    passages = F.filter(passages, contains_keyword)
    passages = when(is_licence_file, array_append(passages, text)).otherwise(passages)
    return (
        evaluate_once(files, lowered=lower("text"))
        .filter(contains_keyword(text) | is_licence_file)
        .select("file", posexplode(array_distinct(passages)).alias("passage", "text"))
    )


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    terms = explode(regexp_extract_all(normalized, lit(_TERM_PATTERN), 0))
    return texts.select(*keys, terms.alias("term")).groupBy(*keys, "term").count()


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each file that matches at least one template."""
    templates = templates.select("licence", "text", xxhash64("text").alias("template"))
    templates, n_templates = checkpoint_and_aggregate(
        templates.dropna().distinct(), "count(*)"
    )
    counts = _count_terms(templates.coalesce(1), "licence", "template")
    idf = counts.groupBy("term").agg((1 + log(n_templates / count("*"))).alias("idf"))
    idf = broadcast_if_small(idf)

    def compute_tfidf(term_counts: DataFrame, *keys: str) -> DataFrame:
        weight = (1 + log("count")) * coalesce("idf", lit(_UNKNOWN_TERM_IDF))
        norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
        return term_counts.join(idf, "term", "left").select(*keys, "term", weight, norm)

    template_terms = compute_tfidf(counts, "licence", "template")
    template_terms = template_terms.toDF(
        "licence", "template", "term", "template_weight", "template_norm"
    )
    # Repartition by file once so that all later groupings reuse the same shuffle.
    passage_terms = _count_terms(passages.repartition("file"), "file", "passage")
    passage_terms = compute_tfidf(passage_terms, "file", "passage").toDF(
        "file", "passage", "term", "weight", "norm"
    )

    # Round the scores so that floating-point summation order cannot affect tie-breaking.
    dot_product = F.sum(col("weight") * col("template_weight"))
    cosine = dot_product / first("norm") / first("template_norm")
    matches = (
        passage_terms.join(broadcast_if_small(template_terms), "term")
        .groupBy("file", "passage", "licence", "template")
        .agg(
            F.round(dot_product, 6).alias("shared"),
            F.round(cosine, 9).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )
    nearest = _first_row_per_key(
        matches, ["file", "passage"], desc("similarity"), "licence", "template"
    )
    is_reserved = col("licence") == RIGHTS_RESERVED
    best = _first_row_per_key(
        nearest, ["file"], is_reserved, desc("shared"), "licence", desc("similarity")
    )
    match = struct("licence", "similarity", col("file.path").alias("found_in"))
    return best.select("file", match.alias("match"))


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _folder(path: Column) -> Column:
    """Return a file's parent folder as an array of path components, starting from the root."""
    parts = split(path, "/")
    return array_remove(F.slice(parts, 1, array_size(parts) - 1), "")


def _resolve_inherited_licences(
    folders: DataFrame, direct_matches: DataFrame
) -> DataFrame:
    """Return the match of the nearest recognized licence file in or above each folder, if any."""
    licensed_folders = (
        direct_matches.filter(col("file.path").rlike(_LICENCE_FILE_PATTERN))
        .groupBy(_folder(col("file.path")).alias("ancestor"))
        .agg(min_by("match", struct("match.licence", "match.found_in")).alias("match"))
    )
    depths = sequence(lit(0), array_size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    folder_ancestors = folders.select(
        "folder", posexplode(ancestors).alias("depth", "ancestor")
    )
    ancestor_matches = join_lookup(folder_ancestors, licensed_folders, ["ancestor"])
    return ancestor_matches.groupBy("folder").agg(
        max_by("match", "depth").alias("above")
    )
