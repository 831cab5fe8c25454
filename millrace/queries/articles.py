"""Term filtering, counting, ranking and indexing queries over the article dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from millrace.functions.text import has_token
from millrace.jobs import indexing, ingest, term_ranking
from millrace.operators import terms
from millrace.operators.question_clusters import term_name
from millrace.operators.sampling import sample_fraction
from millrace.operators.threads import extract_question_features
from millrace.plans.storage import make_scratch_path
from millrace.sources.articles import parse_articles
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.tables import read_table
from millrace.streaming.replay import split_into_ordered_batches

SEARCH_TERM = "Java"
ARTICLE_DOWNSAMPLING_FACTOR = 10


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the article dump."""
    return read_table(spark, data_dir, "article_lines")


def read_parsed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump and return the valid articles."""
    return get_valid_rows(parse_articles(read_dump_lines(spark, data_dir)))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump into an article table and return it."""
    return ingest.load_articles(
        read_dump_lines(spark, data_dir), make_scratch_path(spark, "articles")
    )


def filter_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter articles by the search term, ignoring case, and flag exact-case matches."""
    matches_ignore_case = has_token("text", SEARCH_TERM, ignore_case=True)
    matched_df = read_parsed_articles(spark, data_dir).filter(matches_ignore_case)
    return matched_df.select(
        "line_no", "title", has_token("text", SEARCH_TERM).alias("exact_case")
    )


def term_doc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles with case-sensitive and case-insensitive matches for the search term."""
    return read_parsed_articles(spark, data_dir).agg(
        count_if(has_token("text", SEARCH_TERM)).alias("articles"),
        count_if(has_token("text", SEARCH_TERM, ignore_case=True)).alias(
            "any_case_articles"
        ),
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by the number of articles that mention them."""
    mentions_df = terms.with_mentions(read_parsed_articles(spark, data_dir))
    return terms.rank_terms(terms.count_mentions(mentions_df))


def rank_terms_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms using a count by key, omitting terms with no mentions."""
    entries_df = terms.index_entries(
        terms.with_mentions(read_parsed_articles(spark, data_dir))
    )
    return terms.rank_terms(terms.count_articles_per_term(entries_df))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index and return it with each term's article count."""
    index_df = indexing.build_index(
        read_dump_lines(spark, data_dir), make_scratch_path(spark, "index")
    )
    return terms.with_term_article_counts(index_df)


def rank_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index and rank terms by posting list length."""
    index_df = indexing.build_index(
        read_dump_lines(spark, data_dir), make_scratch_path(spark, "index")
    )
    return terms.rank_terms(terms.count_articles_per_term(index_df))


def upsert_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the index in two batches, keeping each title's latest revision."""
    output_path = make_scratch_path(spark, "current-index")
    for batch_df in split_into_ordered_batches(
        read_dump_lines(spark, data_dir), "line_no", 2
    ):
        index_df = indexing.merge_into_index(batch_df, output_path)
    return index_df


def term_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end ranking job, cross-checked against an inverted index."""
    return term_ranking.rank_dump(
        read_dump_lines(spark, data_dir), make_scratch_path(spark, "ranking")
    )


def term_ranking_ignore_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end ranking job with case-insensitive matching."""
    output_path = make_scratch_path(spark, "ranking")
    return term_ranking.rank_dump_in_any_case(
        read_dump_lines(spark, data_dir), output_path
    )


def rank_large_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dictionary words by article count, omitting words with no mentions."""
    vocabulary_df = read_table(spark, data_dir, "word_list")
    return terms.rank_vocabulary(read_parsed_articles(spark, data_dir), vocabulary_df)


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the article sets of each pair of terms."""
    return terms.compute_term_overlap(
        terms.with_mentions(read_parsed_articles(spark, data_dir))
    )


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate term counts from a 10% sample of articles; only sampled lines are parsed."""
    fraction = 1 / ARTICLE_DOWNSAMPLING_FACTOR
    sampled_df = sample_fraction(
        read_dump_lines(spark, data_dir), ["line_no"], fraction
    )
    counts_df = terms.count_mentions(
        terms.with_mentions(get_valid_rows(parse_articles(sampled_df)))
    )
    return counts_df.selectExpr(
        "term", f"articles * {ARTICLE_DOWNSAMPLING_FACTOR} AS estimate"
    )


def term_popularity_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's article, question and answered-question counts."""
    article_counts_df = terms.count_mentions(
        terms.with_mentions(read_parsed_articles(spark, data_dir))
    )
    questions_by_term = extract_question_features(
        read_table(spark, data_dir, "postings")
    ).groupBy(term_name())
    questions_by_term = questions_by_term.agg(
        count("*").alias("questions"), count("top_score").alias("answered")
    )
    ranked_df = terms.rank_terms(
        article_counts_df.join(questions_by_term, "term", "left").fillna(0),
        name="article_rank",
    )
    return terms.rank_terms(ranked_df, by="questions", name="question_rank")
