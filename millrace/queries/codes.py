"""Character frequencies and optimal prefix codes of articles and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.compression import compress_dump, fit_language_codes
from millrace.operators import prefix_codes
from millrace.plans.storage import make_scratch_path
from millrace.queries.articles import read_dump_lines, read_parsed_articles
from millrace.sources.tables import read_table


def symbol_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the characters in the article texts by ascending frequency."""
    histograms = prefix_codes.build_text_histograms(
        read_parsed_articles(spark, data_dir).select("text")
    )
    return prefix_codes.rank_symbols(prefix_codes.sum_symbol_weights(histograms))


def prefix_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a Huffman code table for each language's documents."""
    documents_df = read_table(spark, data_dir, "documents")
    return fit_language_codes(documents_df, make_scratch_path(spark, "codes"))


def encoded_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's encoded size in bits using its language's code table."""
    return prefix_codes.compute_encoded_sizes(
        read_table(spark, data_dir, "documents"), "doc_id", "lang"
    )


def compress_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the compression job, encoding each article's text and verifying that it decodes."""
    return compress_dump(
        read_dump_lines(spark, data_dir), make_scratch_path(spark, "compressed")
    )
