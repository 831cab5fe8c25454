"""Signature and anagram queries over dictionary words and article titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode

from millrace.functions.text import character_counts, phrase_signature, tokens
from millrace.jobs.anagrams import group_vocabulary, title_anagrams
from millrace.operators import anagrams
from millrace.plans.storage import make_scratch_path
from millrace.queries.articles import read_dump_lines, read_parsed_articles
from millrace.sources.articles import distinct_titles
from millrace.sources.files import read_dictionary
from millrace.sources.tables import read_table


def read_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw dictionary lines and number them in order."""
    return read_dictionary(spark, f"{data_dir}/word_list.parquet")


def char_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's case- and order-insensitive signature and its character counts."""
    signature = phrase_signature("title").alias("signature")
    title_signatures = read_parsed_articles(spark, data_dir).select(
        "line_no", signature
    )
    return title_signatures.withColumn("occurrences", character_counts("signature"))


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words from the dictionary and all articles by signature."""
    lines = read_dump_lines(spark, data_dir)
    output_dir = make_scratch_path(spark, "groups")
    return group_vocabulary(lines, _read_dictionary(spark, data_dir), output_dir)


def anagram_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dictionary anagrams of every word in each article title."""
    probe = explode(array_distinct(tokens("title"))).alias("probe")
    probes = read_parsed_articles(spark, data_dir).select("line_no", probe)
    return anagrams.look_up_anagrams(probes, _read_dictionary(spark, data_dir))


def multiset_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dictionary words that each title's letters can form, with the unused letters."""
    titles = distinct_titles(read_dump_lines(spark, data_dir))
    return anagrams.find_contained_words(
        titles, "title", _read_dictionary(spark, data_dir)
    )


def phrase_anagrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the title anagram job end to end, with at most two words per anagram."""
    lines = read_dump_lines(spark, data_dir)
    output_dir = make_scratch_path(spark, "anagrams")
    return title_anagrams(
        lines, _read_dictionary(spark, data_dir), output_dir, max_words=2
    ).selectExpr(
        "title",
        "coalesce(get(words, 0), '') AS first_word",
        "coalesce(get(words, 1), '') AS second_word",
    )


def phrase_anagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anagrams of up to three words for each distinct word in the titles."""
    title_words = read_parsed_articles(spark, data_dir).select(
        explode(tokens("title")).alias("phrase")
    )
    title_words = title_words.filter("phrase != ''").distinct()
    return anagrams.find_phrase_anagrams(
        title_words, "phrase", _read_dictionary(spark, data_dir), 3
    )


def _read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_list").select("word")
