"""Detect and mask personal data (PII).

Regular expressions find candidate spans, validators such as checksums verify them, and nearby
context words raise or lower their confidence score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from millrace.llm.columns import document_key, wrap_rows_with_key
from millrace.llm.recognizers import RECOGNIZERS, Recognizer

_CONTEXT_CHARACTERS = 40
_CONTEXT_BONUS = 0.35
_CONTEXT_PENALTY = 0.2


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) for each row.

    Each recognizer finds its leftmost non-overlapping matches. A match that fails validation is
    dropped and not retried at another length. Spans of different kinds may overlap. Offsets are
    zero-based code point positions, and ``end`` is exclusive. Spans are ordered by recognizer,
    then by start offset. Null and empty texts have no spans, and duplicate rows each get the same
    spans.
    """
    spans = _detect_spans(docs, recognizers, min_score)
    docs_with_spans = docs.select(document_key()).join(spans, "key", "left")
    return docs_with_spans.select(
        "key.doc_id", coalesce("spans", array()).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``docs`` with a tag such as ``<email>``.

    Overlapping spans are merged and use the first span's tag.
    """
    spans = _detect_spans(docs, recognizers, min_score).select("key", inline("spans"))
    span_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(col("start") >= col("resume"), struct("resume", "start", "kind"))
    redactions = (
        spans.withColumn("resume", zeroifnull(previous_max_end))
        .groupBy("key")
        .agg(sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("tail"))
    )
    text = col("row.text")

    def render_gap_and_tag(gap: Column) -> Column:
        unmasked_text = substr(text, gap["resume"] + 1, gap["start"] - gap["resume"])
        return concat(unmasked_text, lit("<"), gap["kind"], lit(">"))

    masked_prefix = array_join(transform("gaps", render_gap_and_tag), "")
    masked_text = coalesce(concat(masked_prefix, substr(text, col("tail") + 1)), text)
    rows = wrap_rows_with_key(docs, document_key()).join(redactions, "key", "left")
    return rows.select(col("row").withField("text", masked_text).alias("row")).select(
        "row.*"
    )


def _detect_spans(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    """Return ``spans`` for each document ``key``, omitting documents that have none."""
    scores = (
        when(col("rule") == i, _score_match(rule)) for i, rule in enumerate(recognizers)
    )
    kind = get(lit([rule.kind for rule in recognizers]), "rule").alias("kind")
    sortable_span = struct(
        "rule", "start", struct(kind, "start", "end", "score").alias("span")
    )
    return (
        _find_candidate_matches(docs, recognizers)
        .withColumn("score", coalesce(*scores))
        .filter(col("score") >= min_score)
        .groupBy("key")
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )


def _find_candidate_matches(
    docs: DataFrame, recognizers: Sequence[Recognizer]
) -> DataFrame:
    """Return every regex match with its offsets and context, without shuffling the full texts."""

    def extract_matches_and_gaps(rule: Recognizer) -> Column:
        matches = regexp_extract_all("text", lit(rule.pattern), 0).alias("matches")
        gaps = split("text", rule.pattern).alias("gaps")
        return when(col("text").rlike(rule.pattern), struct(matches, gaps))

    prefilter_pattern = "|".join(dict.fromkeys(rule.hint for rule in recognizers))
    gap_before = get("cut.gaps", "number")
    gap_after = get("cut.gaps", col("number") + 1)
    width = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(gap_before, width), left(gap_after, width))
    matches = (
        docs.filter(col("text").rlike(prefilter_pattern))
        .select(document_key(), "text")
        .select(
            "key",
            posexplode(array(*map(extract_matches_and_gaps, recognizers))).alias(
                "rule", "cut"
            ),
        )
        .select("*", posexplode("cut.matches").alias("number", "value"))
        .select(
            "key",
            "rule",
            "number",
            "value",
            (length(gap_before) + length("value")).alias("advance"),
            lower(context).alias("context"),
        )
    )
    # A match's end offset is the cumulative length of all gaps and matches up to and including it.
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("number"))
    matches_with_end = (
        matches.repartition("key").distinct().withColumn("end", end.cast("int"))
    )
    return matches_with_end.withColumn("start", col("end") - length("value"))


def _score_match(rule: Recognizer) -> Column:
    """Return the confidence score of a match, or null if it fails validation."""

    def score_context(keywords: Sequence[str], weight: float) -> Column:
        if not keywords:
            return lit(0.0)
        pattern = rf"(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})"
        return when(col("context").rlike(pattern), weight).otherwise(0.0)

    score = (
        rule.score
        + score_context(rule.support, _CONTEXT_BONUS)
        - score_context(rule.doubt, _CONTEXT_PENALTY)
    )
    return when(rule.is_valid(col("value")), F.round(least(score, lit(1.0)), 6))
