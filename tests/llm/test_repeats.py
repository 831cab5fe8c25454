"""Tests for repeated passage removal with a sparse suffix array."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.errors import VerificationError
from millrace.llm import queries
from millrace.llm.repeats import remove_repeats
from millrace.llm.suffix_sort import sort_suffixes
from tests.llm import plain
from tests.support import assert_same_rows


def run_suffix_sort(data, bases=None):
    starts = np.arange(len(data))
    ends = np.full(len(data), len(data))
    groups = np.zeros(len(data))
    return sort_suffixes(np.frombuffer(data, np.uint8), starts, ends, groups, bases)


def assert_spans_match_reference(documents, rows, length, **options):
    expected = plain.remove_repeated_spans([text for _, text in rows], length)
    actual = remove_repeats(documents(rows), length, **options).select(
        "doc_id", "spans", "kept"
    )
    assert_same_rows(
        actual.collect(), [(i, *result) for (i, _), result in zip(rows, expected)]
    )


def assert_word_counts_match_reference(documents, rows, length, **options):
    expected = plain.count_repeated_words([text for _, text in rows], length)
    actual = remove_repeats(documents(rows), report_words=length, **options)
    actual = actual.select("doc_id", "n_repeated_words")
    assert_same_rows(
        actual.collect(), [(i, count) for (i, _), count in zip(rows, expected)]
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=60).map(str.encode))
def test_sorts_suffixes_and_computes_lcp_array(data):
    order, lcp = run_suffix_sort(data)
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in order] == suffixes
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])
    ]


def test_detects_hash_collisions_and_retries_with_next_base():
    # With a hash base of 1, all anagrams collide.
    data = b"abbabaabbaababba"
    with pytest.raises(VerificationError):
        run_suffix_sort(data, [1])
    assert np.array_equal(run_suffix_sort(data, [1, 257]), run_suffix_sort(data))


@pytest.mark.parametrize(
    "length, max_bucket", [(24, 4096), (13, 4096), (24, 6), (1, 4096)]
)
def test_removed_spans_match_reference_on_random_fragments(
    documents, length, max_bucket
):
    rng = random.Random(length)
    source_text = "".join(rng.choices("abcé", k=1500)) + "-" * 40 + "ab" * 20

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(1, 40)]

    rows = [
        (i, "".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for i in range(150)
    ]
    assert_spans_match_reference(documents, rows, length, max_bucket=max_bucket)


def test_handles_edge_case_rows_and_boundary_lengths(documents, odd_rows):
    passage = "".join(plain.generate_words("passage", 300))
    long_text = odd_rows[3][1]
    texts = [
        passage[:400],
        f"<{passage[:400]}>",
        f"({passage[500:899]})",
        passage[500:899],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 300_000,
        long_text[(1 << 18) - 300 : (1 << 18) + 300],
    ]
    texts += [passage[1000:1200], passage[1200:1400], passage[1000:1400]]
    assert_spans_match_reference(documents, [*enumerate(texts), *odd_rows], 400)
    assert remove_repeats(documents([])).collect() == []


def test_query_summary_matches_reference(sample, texts):
    expected = []
    results = plain.remove_repeated_spans(dict(texts).values(), 400)
    counts = plain.count_repeated_words(dict(texts).values(), 51)
    for (doc_id, text), (spans, remaining), count in zip(texts, results, counts):
        size = len(text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, size, size - len(remaining), len(spans), digest, count)
        )
    assert_same_rows(sample.run(queries.repeated_passages).collect(), expected)


def test_query_reports_passages_too_short_to_remove(spark, documents, tmp_path):
    long = plain.generate_words("long", 51)
    short = plain.generate_words("short", 50)
    texts = [f"before {' '.join(long)} after", "\n".join(long).upper()]
    texts += [
        f"left {' '.join(short)} right",
        " ".join(short),
        " ".join(plain.generate_words("own", 300)),
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0, 0, 0, 0, 0]
    assert [row.n_repeated_words for row in actual] == [51, 51, 0, 0, 0]


@pytest.mark.parametrize("length, max_bucket", [(9, 4096), (5, 6), (1, 4096)])
def test_repeated_word_counts_match_reference_on_random_fragments(
    documents, length, max_bucket
):
    rng = random.Random(length)
    source_words = (
        plain.generate_words("stock", 1500, "abcé") + ["-"] * 40 + ["a", "b"] * 20
    )

    def sample_fragment():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(1, 20)])

    rows = [
        (i, "\n".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for i in range(150)
    ]
    assert_word_counts_match_reference(documents, rows, length, max_bucket=max_bucket)


def test_counts_repeated_words_in_edge_case_rows(documents, odd_rows):
    texts = ["x " * 51, "y " * 52, " ".join(odd_rows[3][1].split()[40_000:45_000])]
    assert_word_counts_match_reference(
        documents, [*enumerate(texts), *odd_rows, (None, "z " * 60)], 51
    )
    assert remove_repeats(documents([]), report_words=51).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(documents([]), report_words=0)
