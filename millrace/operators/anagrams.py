"""Anagram matching of words and phrases by character multiset.

Exact matches use an equi-join on signatures. Containment uses a join with prefix filtering: each
word is keyed by its rarest few letters, and each phrase probes with combinations of its letters. A
bitmask in the join condition prunes nearly all false positives before the exact subtraction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    call_function,
    explode,
    expr,
    length,
    size,
    when,
)

from millrace.functions.columns import constant
from millrace.functions.text import (
    character_runs,
    split_characters,
    phrase_signature,
    word_signature,
)
from millrace.plans.batches import extract_code_points
from millrace.plans.lineage import checkpoint, evaluate_once
from millrace.plans.partitions import spread
from millrace.plans.skew import broadcast_if_small, join_lookup

# Maximum letters per join key. Keys are shortened if the alphabet allows too many combinations.
_MAX_KEY_LENGTH = 3
_MAX_KEYS = 200_000

_CANDIDATE_JOIN_CONDITION = "probe = key AND (needed & ~offered) = 0"

# All distinct permutations of ``words``, built by inserting each word in turn at every position.
_PERMUTATIONS_EXPR = """
    aggregate(words, CAST(array(array()) AS array<array<string>>), (orders, word) ->
        array_distinct(flatten(transform(orders, order ->
            transform(sequence(1, size(order) + 1), place -> array_insert(order, place, word))))))
"""


def compute_word_signatures(words: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``word`` with its ``signature``."""
    distinct_words = words.select("word").filter("word != ''").distinct()
    return distinct_words.withColumn("signature", word_signature("word"))


def group_anagrams(words: DataFrame) -> DataFrame:
    """Group distinct words into anagram sets, returning ``signature, words, n_words``."""
    groups = compute_word_signatures(words).groupBy("signature")
    return groups.agg(expr("sort_array(collect_list(word)) AS words")).withColumn(
        "n_words", size("words")
    )


def look_up_anagrams(probes: DataFrame, words: DataFrame) -> DataFrame:
    """Join each row to every dictionary ``word`` that is an anagram of its ``probe``."""
    probe_signatures = evaluate_once(probes, signature=word_signature("probe"))
    return join_lookup(
        probe_signatures, compute_word_signatures(words), ["signature"]
    ).drop("signature")


def find_contained_words(
    phrases: DataFrame, phrase_col: str, words: DataFrame
) -> DataFrame:
    """Join each row to every ``word`` its phrase's letters can form, and add the ``remainder``."""
    index = _WordIndex.build(words)
    phrase_signatures = spread(phrases).withColumn("rest", phrase_signature(phrase_col))
    return index.take_word(phrase_signatures).select(
        *phrases.columns, "word", "remainder"
    )


def find_phrase_anagrams(
    phrases: DataFrame, phrase_col: str, words: DataFrame, max_words: int = 2
) -> DataFrame:
    """Join each row to every anagram of its phrase made of up to ``max_words`` ``words``.

    Some word must contain the rarest remaining letter, so each step considers only those words,
    and the last step looks up the remainder. Only complete word sets are expanded to permutations.
    """
    if max_words < 1:
        raise ValueError("an anagram needs room for at least one word")
    index = _WordIndex.build(words)
    partial_df = spread(phrases).withColumns(
        {
            "rest": phrase_signature(phrase_col),
            "words": expr("CAST(array() AS array<string>)"),
        }
    )
    append_word_sql = "sort_array(array_compact(array_append(words, word))) AS words"
    for step in range(max_words - 1):
        matched_df = index.take_word(partial_df, with_rarest_letter=True)
        partial_df = matched_df.selectExpr(
            *phrases.columns, "remainder AS rest", append_word_sql
        )
        # Words that share the rarest letter match in several orders; deduplicate before extending.
        if 0 < step < max_words - 2:
            partial_df = spread(partial_df.distinct())
    complete_df = partial_df.join(index.entries, expr("rest = signature"))
    word_sets = complete_df.selectExpr(*phrases.columns, append_word_sql).distinct()
    return word_sets.selectExpr(
        *phrases.columns, f"explode({_PERMUTATIONS_EXPR}) AS words"
    )


@dataclass(frozen=True)
class _WordIndex:
    """A dictionary index (``word, signature, key, needed``) and its alphabet, rarest letter first.

    Includes a sentinel entry with a null word and an empty signature. A fully consumed phrase
    matches only the sentinel, so it passes through the remaining search steps unchanged.
    """

    entries: DataFrame
    alphabet: Column
    key_length: int

    @classmethod
    def build(cls, words: DataFrame) -> _WordIndex:
        signatures = checkpoint(compute_word_signatures(words))
        # Safe to collect: there is at most one row per Unicode character.
        counts = (
            signatures.select(explode(split_characters("signature")))
            .groupBy("col")
            .count()
            .collect()
        )
        letters = [
            letter for letter, _ in sorted(counts, key=lambda row: (row[1], row[0]))
        ]
        alphabet = constant(letters, "array<string>")
        key_length = _MAX_KEY_LENGTH
        while key_length > 1 and math.comb(len(letters), key_length) > _MAX_KEYS:
            key_length -= 1

        sentinel = words.sparkSession.sql(
            "SELECT string(NULL) AS word, '' AS signature"
        )
        rarest = F.slice(
            array_intersect(alphabet, split_characters("signature")), 1, key_length
        )
        index_columns = {
            "key": array_join(rarest, ""),
            "needed": _signature_bitmask("signature"),
        }
        entries = signatures.unionByName(sentinel).withColumns(index_columns)
        return cls(broadcast_if_small(entries), alphabet, key_length)

    def take_word(
        self, offers: DataFrame, with_rarest_letter: bool = False
    ) -> DataFrame:
        """Join rows to the entries contained in their ``rest``, and add the ``remainder``."""
        letters = array_intersect(self.alphabet, split_characters("rest"))
        probes = evaluate_once(
            offers, letters=letters, offered=_signature_bitmask("rest")
        )
        if with_rarest_letter:
            probes = probes.filter("size(letters) > 0 OR rest = ''")
            probes = probes.selectExpr(
                "*", "0 AS last", "coalesce(get(letters, 0), '') AS probe"
            )
        else:
            probes = probes.selectExpr("*", "posexplode(letters) AS (last, probe)")
        for _ in range(self.key_length - 1):
            # The index past the last letter appends nothing, which produces the shorter keys.
            next_positions = "sequence(least(last + 1, size(letters)), size(letters))"
            probes = probes.withColumn("last", expr(f"explode({next_positions})"))
            probes = probes.withColumn(
                "probe", expr("concat_ws('', probe, get(letters, last))")
            )
        candidates = probes.join(self.entries, expr(_CANDIDATE_JOIN_CONDITION))
        remainder = arrow_udf(_subtract_signatures, "string")("rest", "signature")
        return evaluate_once(candidates, remainder=remainder).filter(
            "remainder IS NOT NULL"
        )


def _signature_bitmask(signature_col: str) -> Column:
    """Build a bitmask of present and repeated characters. A sub-multiset sets no extra bits."""

    def set_run_bits(mask: Column, run: Column) -> Column:
        bits = when(length(run) > 1, (1 << 32) + 1).otherwise(1)
        return mask.bitwiseOR(
            call_function("shiftleft", bits, F.ascii(run).bitwiseAND(31))
        )

    return aggregate(character_runs(signature_col), expr("0L"), set_run_bits)


def _subtract_signatures(offers: pa.Array, needs: pa.Array) -> pa.Array:
    """Return the multiset difference ``offers - needs``, or null where ``needs`` is not contained.

    Prefixing each character with its row index turns the batch into one sorted array, so a single
    search covers every row. Spark's array functions are several times slower for this.
    """
    (offer_rows, offer_codes), (need_rows, need_codes) = extract_code_points(
        offers
    ), extract_code_points(needs)
    offer_keys = np.append(offer_rows << 21 | offer_codes, -1)
    need_keys = need_rows << 21 | need_codes
    duplicate_rank = np.arange(len(need_keys)) - need_keys.searchsorted(need_keys)
    positions = np.minimum(
        offer_keys[:-1].searchsorted(need_keys) + duplicate_rank, len(offer_codes)
    )
    is_match = offer_keys[positions] == need_keys
    null_mask = np.bincount(need_rows[~is_match], minlength=len(offers)) > 0
    is_unused = np.bincount(positions[is_match], minlength=len(offer_codes)) == 0
    text = offer_codes[is_unused].tobytes().decode("utf-32-le")
    offsets = offer_rows[is_unused].searchsorted(np.arange(len(offers) + 1)).tolist()
    return pa.array(
        [text[start:end] for start, end in pairwise(offsets)],
        pa.string(),
        mask=null_mask,
    )
