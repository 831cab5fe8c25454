"""Jobs that fit optimal prefix codes to a corpus and use them to compress it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.errors import VerificationError
from millrace.operators import prefix_codes
from millrace.plans.storage import store
from millrace.sources.articles import parse_articles
from millrace.sources.quarantine import get_valid_rows

_DIGEST_EXPR = "unhex(sha2(text, 256))"


def fit_language_codes(documents: DataFrame, output: str) -> DataFrame:
    """Fit and write an optimal character-level prefix code for each language."""
    histograms = prefix_codes.build_text_histograms(documents.select("lang", "text"))
    weights = prefix_codes.sum_symbol_weights(histograms, ["lang"])
    return store(prefix_codes.fit_codes(weights, ["lang"]), f"{output}/codes")


def compress_dump(lines: DataFrame, output: str) -> DataFrame:
    """Write the code table and encoded texts, then verify that the output decodes correctly."""
    texts = get_valid_rows(parse_articles(lines)).select("line_no", "text")
    weights = prefix_codes.sum_symbol_weights(
        prefix_codes.build_text_histograms(texts.select("text"))
    )
    codes = store(prefix_codes.fit_codes(weights), f"{output}/codes")
    code_table = prefix_codes.collect_code_table(codes)

    with_metadata = texts.selectExpr(
        "*", "bigint(length(text)) AS n_chars", f"{_DIGEST_EXPR} AS text_sha256"
    )
    encoded = store(
        prefix_codes.encode_texts(with_metadata, code_table), f"{output}/texts"
    )
    verify_round_trip(encoded, code_table)
    return encoded.drop("text_sha256")


def verify_round_trip(encoded: DataFrame, code_table: Mapping[str, str]) -> None:
    """Check each decoded text against its stored digest, avoiding a join with the source dump."""
    mismatches = prefix_codes.decode_texts(encoded, code_table).filter(
        f"{_DIGEST_EXPR} != text_sha256"
    )
    count, first_line_no = mismatches.selectExpr("count(*)", "min(line_no)").first()
    if count:
        raise VerificationError(
            f"{count} texts do not decode, first that of line {first_line_no}"
        )
