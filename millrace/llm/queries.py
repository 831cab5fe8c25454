"""Queries that apply the corpus operators to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    transform,
)

from millrace.llm import mixing, neighbours
from millrace.llm.columns import in_fold
from millrace.llm.decontamination import flag_contaminated
from millrace.llm.language_id import identify_languages, train_language_model
from millrace.llm.line_dedup import boilerplate_report
from millrace.llm.minhash import MinHash
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.perplexity import score_documents
from millrace.llm.personal_data import find_personal_data
from millrace.llm.pitman_yor import fit_pitman_yor
from millrace.llm.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from millrace.llm.repeats import remove_repeats
from millrace.llm.tables import read_corpus_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing two words in 13 to differ."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir, "documents"), benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained with one seventh of them held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_pitman_yor(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that are boilerplate within its source."""
    return boilerplate_report(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 400 bytes, and hash the rest.

    Repeated passages of over 50 words may have fewer bytes, so their words are counted as well.
    """
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.8 on two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, MinHash(shingle_words=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default source mix samples from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.DEFAULT_WEIGHTS, mixing.DEFAULT_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
