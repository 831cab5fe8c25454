"""Tests for PII detection and masking. All addresses, numbers and secrets here are fictitious."""

import hashlib
import random

from millrace.llm import queries
from millrace.llm.personal_data import find_personal_data, mask_personal_data
from millrace.llm.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from tests.llm import plain
from tests.support import assert_same_rows

CARD_NUMBER = "4111 1111-1111 1111"


def test_spans_match_reference_patterns(documents, odd_rows):
    rng = random.Random(0)
    parts = [CARD_NUMBER, "a@b.c", "1.2.3.4", "+1 (555) 010-0000", "00255", "256"]
    parts += "@.+-_ 7x\n\N{ROCKET}"
    rows = [(i, "".join(rng.choices(parts, k=14))) for i in range(600)] + odd_rows
    actual = find_personal_data(documents(rows), HIGH_CONFIDENCE_RECOGNIZERS).collect()
    actual = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual]
    assert_same_rows(
        actual, [(doc_id, plain.find_pii_spans(text)) for doc_id, text in rows]
    )


def test_validates_checksums_and_adjusts_scores_by_context(documents):
    cases = {
        f"see {CARD_NUMBER}": [("card", 0.75)],
        f"Visa: {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.55)],
        "card 4111 1111 1111 1112": [],
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "amex 378282246310005": [("short_card", 0.75)],
        "discard 378282246310005": [],
        "call (212) 555-0100": [("national_phone", 0.65)],
        "SSN 123-45-6789 or 000-45-6789": [("ssn", 0.65)],
        'api_key = "' + "ab12" * 8 + '"': [("secret", 0.65)],
        "a" * 200_000
        + " "
        + "1" * 200_000
        + " x@y"
        + ".z" * 100_000: [("email", 0.85)],
    }
    actual = find_personal_data(documents(list(cases))).orderBy("doc_id").collect()
    assert [[(s.kind, s.score) for s in row.spans] for row in actual] == list(
        cases.values()
    )


def test_masking_replaces_overlapping_spans_once(documents):
    docs = documents(["\N{ROCKET} me@10.0.0.1 and 10.0.0.2.", "clean", None])
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    expected = ["\N{ROCKET} <email> and <ip>.", "clean", None]
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == expected
    assert find_personal_data(documents([])).collect() == []


def test_query_counts_and_hashes_spans(sample, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain.find_pii_spans(text)
        counts = (
            sum(kind == rule.kind for kind, *_ in spans)
            for rule in HIGH_CONFIDENCE_RECOGNIZERS
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(
        sample.run(queries.personal_data_spans).drop("spans").collect(), expected
    )
