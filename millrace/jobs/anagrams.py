"""Jobs that find anagrams in the words and titles of an article dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from millrace.functions.text import tokens
from millrace.operators.anagrams import group_anagrams, find_phrase_anagrams
from millrace.plans.storage import store
from millrace.sources.articles import distinct_titles, parse_articles
from millrace.sources.quarantine import get_valid_rows


def group_vocabulary(lines: DataFrame, dictionary: DataFrame, output: str) -> DataFrame:
    """Group all dictionary and article words into anagram groups and write the result."""
    words = get_valid_rows(parse_articles(lines)).select(
        explode(tokens("text")).alias("word")
    )
    return store(
        group_anagrams(words.union(dictionary.select("word"))), f"{output}/groups"
    )


def title_anagrams(
    lines: DataFrame, dictionary: DataFrame, output: str, *, max_words: int = 2
) -> DataFrame:
    """Write every sequence of dictionary words that is an anagram of an article title."""
    anagrams = find_phrase_anagrams(
        distinct_titles(lines), "title", dictionary, max_words
    )
    return store(anagrams, f"{output}/anagrams")
