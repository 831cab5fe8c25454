"""Text expressions: tokenization, keyword matching, signatures, length limits and bracket depth."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    concat,
    contains,
    expr,
    least,
    length,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName, to_column, constant

# Character limit for a short post, and the remaining length below which a warning is shown.
LENGTH_LIMIT = 140
WARNING_MARGIN = 15


def tokens(text: ColumnOrName) -> Column:
    """Split text on single spaces. Punctuation and other whitespace remain part of the tokens."""
    return split(text, " ")


def term_array(terms: Sequence[str]) -> Column:
    """Validate a vocabulary and return it as an array literal."""
    if not terms or "" in terms or len(set(terms)) != len(terms):
        raise ValueError(f"terms must be distinct and not empty: {terms!r}")
    return constant(list(terms), "array<string>")


def term_index(value: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return the zero-based index of the term that exactly matches the value, or null."""
    position = array_position(term_array(terms), to_column(value))
    return (nullifzero(position) - 1).cast("int")


def find_matching_terms(
    text: ColumnOrName, terms: Sequence[str], ignore_case: bool = False
) -> Column:
    """Return the distinct terms that appear as whole tokens, lowercased if ``ignore_case``."""
    if ignore_case:
        lowercase_terms = transform(term_array(terms), lambda term: lower(term))
        return array_intersect(tokens(lower(text)), lowercase_terms)
    return array_intersect(tokens(text), term_array(terms))


def has_token(text: ColumnOrName, term: str, ignore_case: bool = False) -> Column:
    """Check whether ``term`` appears as a whole token, without splitting the text."""
    if not term or " " in term:
        raise ValueError(f"a token is not empty and holds no space: {term!r}")
    padded = concat(lit(" "), text, lit(" "))
    target = lit(f" {term} ")
    return (
        contains(lower(padded), lower(target))
        if ignore_case
        else padded.contains(target)
    )


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a case-sensitive substring."""
    return reduce(
        or_, (contains(text, lit(keyword)) for keyword in keywords), lit(False)
    )


def split_characters(text: ColumnOrName) -> Column:
    """Split text into one string per code point. Empty text produces an empty array."""
    return array_remove(split(text, ""), "")


def word_signature(word: ColumnOrName) -> Column:
    """Lowercase a word and sort its characters, so that anagrams share a signature."""
    return _sort_characters(lower(word))


def phrase_signature(phrase: ColumnOrName) -> Column:
    """Return the anagram signature of a whole phrase, ignoring spaces."""
    return _sort_characters(replace(lower(phrase), lit(" ")))


def character_runs(signature: ColumnOrName) -> Column:
    """Split a signature into runs of the same character: ``aabc`` gives ``aa``, ``b``, ``c``."""
    return regexp_extract_all(signature, lit(r"(?s)(.)\1*+"), 0)


def character_counts(signature: ColumnOrName) -> Column:
    """Return an array of structs with each character ``ch`` of a signature and its count ``n``."""
    return transform(
        character_runs(signature),
        lambda run: struct(substring(run, 1, 1).alias("ch"), length(run).alias("n")),
    )


def remaining_length(text: ColumnOrName, limit: int = LENGTH_LIMIT) -> Column:
    """Return ``limit`` minus the text length in code points, treating null as empty."""
    return limit - zeroifnull(length(text))


def warning_level(remaining: ColumnOrName, margin: int = WARNING_MARGIN) -> Column:
    """Map remaining length to ``red`` if negative, ``orange`` if below ``margin``, else ``green``."""
    remaining = to_column(remaining)
    return (
        when(remaining < 0, "red").when(remaining < margin, "orange").otherwise("green")
    )


def bracket_depths(text: ColumnOrName) -> Column:
    """Compute the ``final_depth`` and ``min_depth`` of parenthesis nesting, both starting at 0."""
    # Drop adjacent "()" pairs: they affect neither result and cover most parentheses in prose.
    brackets = replace(regexp_replace(text, "[^()]+", ""), lit("()"))

    def update_depths(acc: Column, bracket: Column) -> Column:
        depth = acc["final_depth"] + when(bracket == "(", 1).otherwise(-1)
        min_depth = least(acc["min_depth"], depth)
        return struct(depth.alias("final_depth"), min_depth.alias("min_depth"))

    initial_depths = expr("struct(0L AS final_depth, 0L AS min_depth)")
    return aggregate(split_characters(brackets), initial_depths, update_depths)


def _sort_characters(text: Column) -> Column:
    return array_join(sort_array(split(text, "")), "")
