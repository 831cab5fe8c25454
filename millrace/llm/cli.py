"""Command-line interface: ``python -m millrace.llm JOB TABLE... --output FOLDER``.

Each job applies one operator with its default options to Parquet tables.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import language_id, mixing, neighbours
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.licences import scan_licences
from millrace.llm.line_dedup import drop_boilerplate, url_host
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.perplexity import score_documents
from millrace.llm.personal_data import mask_personal_data
from millrace.llm.pitman_yor import fit_pitman_yor
from millrace.llm.repeats import remove_repeats


def _run_language_id(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each document's language with a model trained on labelled documents."""
    return language_id.identify_languages(
        documents, language_id.train_language_model(labelled)
    )


def _run_language_segmentation(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Segment each document into single-language spans."""
    return language_id.find_language_spans(
        documents, language_id.train_language_model(labelled)
    )


def _run_boilerplate_removal(documents: DataFrame) -> DataFrame:
    """Remove each site's boilerplate lines. The site is the host of `url`, or else `source`."""
    return drop_boilerplate(
        documents, url_host("url") if "url" in documents.columns else "source"
    )


def _run_near_dedup(documents: DataFrame) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(documents)


def _run_substring_dedup(documents: DataFrame) -> DataFrame:
    """Cut out the passages of 400 bytes or more that occur more than once."""
    return remove_repeats(documents)


def _run_decontamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(documents, benchmark)


def _run_pii_masking(documents: DataFrame) -> DataFrame:
    """Mask personal data (PII) with placeholder tags."""
    return mask_personal_data(documents)


def _run_licence_scan(files: DataFrame) -> DataFrame:
    """Detect each file's licence, falling back to the nearest licence file."""
    return scan_licences(files)


def _run_perplexity_scoring(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Compute each document's perplexity under a model fitted to the training texts."""
    return score_documents(documents, fit_pitman_yor(training))


def _run_vector_search(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Find each query's 20 nearest vectors."""
    return neighbours.search(neighbours.build_index(vectors), queries)


def _run_source_mixing(documents: DataFrame) -> DataFrame:
    """Upsample or downsample documents to match the default source weights."""
    return mixing.mix_sources(documents, mixing.DEFAULT_WEIGHTS, mixing.DEFAULT_BUDGET)


JOBS = {
    "identify-languages": _run_language_id,
    "segment-languages": _run_language_segmentation,
    "strip-boilerplate": _run_boilerplate_removal,
    "drop-near-duplicates": _run_near_dedup,
    "remove-repeats": _run_substring_dedup,
    "decontaminate": _run_decontamination,
    "mask-personal-data": _run_pii_masking,
    "scan-licences": _run_licence_scan,
    "score-perplexity": _run_perplexity_scoring,
    "find-neighbours": _run_vector_search,
    "mix-sources": _run_source_mixing,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the output directory, which must not already exist."""
    parser = argparse.ArgumentParser(prog="millrace.llm")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for table in inspect.signature(job).parameters:
            subparser.add_argument(table, help="a Parquet table")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = vars(parser.parse_args(argv))
    name, output = args.pop("job"), args.pop("output")
    spark = SparkSession.builder.appName(f"millrace {name}").getOrCreate()
    tables = {table: spark.read.parquet(path) for table, path in args.items()}
    JOBS[name](**tables).write.parquet(output)
