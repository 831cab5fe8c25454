"""Jobs that rank terms by the number of articles in a dump that mention them."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from millrace.defaults import TERMS
from millrace.errors import VerificationError
from millrace.operators.terms import (
    count_mentions,
    count_mentions_ignore_case,
    index_entries,
    count_articles_per_term,
    rank_terms,
    with_mentions,
    with_mentions_ignore_case,
)
from millrace.plans.storage import store, write_text
from millrace.sources.articles import parse_articles
from millrace.sources.quarantine import quarantine_invalid_rows

log = logging.getLogger(__name__)


def rank_dump(
    lines: DataFrame, output: str, *, terms: Sequence[str] = TERMS, strict: bool = False
) -> DataFrame:
    """Rank terms directly and from an inverted index, time both, and check that they agree.

    The dump is read once; both rankings start from the stored terms of each article.
    """
    seconds: dict[str, float] = {}
    with _timed("parsing", seconds):
        mentions = quarantine_invalid_rows(
            with_mentions(parse_articles(lines), terms), f"{output}/articles", strict
        )
    with _timed("direct ranking", seconds):
        ranking = store(
            rank_terms(count_mentions(mentions, terms), terms), f"{output}/ranking"
        )
    with _timed("index ranking", seconds):
        index = store(
            index_entries(mentions).sortWithinPartitions("term"), f"{output}/index"
        )
        index_ranking = rank_terms(count_articles_per_term(index), terms).collect()
    write_text(lines.sparkSession, f"{output}/seconds.json", json.dumps(seconds) + "\n")

    direct_ranking = ranking.filter("articles > 0").collect()
    if set(index_ranking) != set(direct_ranking):
        raise VerificationError(
            f"the index gives {index_ranking}, but counting gives {direct_ranking}"
        )
    return ranking


def rank_dump_in_any_case(
    lines: DataFrame, output: str, *, terms: Sequence[str] = TERMS, strict: bool = False
) -> DataFrame:
    """Rank terms case-insensitively, and include their case-sensitive counts."""
    parsed_df = with_mentions_ignore_case(parse_articles(lines), terms)
    counts = count_mentions_ignore_case(
        quarantine_invalid_rows(parsed_df, f"{output}/articles", strict), terms
    )
    return store(rank_terms(counts, terms), f"{output}/ranking")


@contextmanager
def _timed(step: str, seconds: dict[str, float]) -> Iterator[None]:
    start = time.perf_counter()
    yield
    seconds[step] = round(time.perf_counter() - start, 3)
    log.info("%s took %.3f s", step, seconds[step])
