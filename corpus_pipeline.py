"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm import mixing
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.language_id import drop_unidentified, train_language_model
from millrace.llm.line_dedup import drop_boilerplate
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.tables import read_corpus_table
from millrace.plans.workspace import Workspace, keep


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and keep documents mostly in a known language.

    Null labels are allowed. Documents whose text is null or contains no letters are dropped. If no
    document has a label, all documents are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate.

    A null source is treated as its own group. ``n_chars`` is recomputed.
    """
    stripped = drop_boilerplate(docs)
    return stripped.withColumns({"n_chars": length("text").cast("long")})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID in each group.

    Documents with no words or no ID pass through unchanged.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the default mixture; ``copy`` indexes the repeats."""
    return mixing.mix_sources(docs, mixing.DEFAULT_WEIGHTS, mixing.DEFAULT_BUDGET)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_name)
