"""Command-line interface: ``python -m millrace JOB INPUT... --output FOLDER [options]``.

Each job's options are derived from the keyword-only parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InputError, VerificationError
from millrace.jobs import (
    anagrams,
    cohorts,
    compression,
    embeddings,
    indexing,
    ingest,
    motion,
    outliers,
    palettes,
    pictures,
    postings,
    posts,
    routes,
    term_ranking,
    thread_clusters,
)
from millrace.plans import limits
from millrace.plans.storage import store
from millrace.sources.files import read_input
from millrace.sources.listing import list_files_with_ids
from millrace.sources.tables import SCHEMAS, read_parquet
from millrace.sources.wide_csv import Header, read_header
from millrace.streaming import forms, rankings
from millrace.streaming.job import create_stream_session

# Maps each job name to its function, followed by its input types.
BATCH_JOBS = {
    "load-articles": (ingest.load_articles, "article_lines"),
    "load-postings": (ingest.load_postings, "posting_lines"),
    "load-wide-csv": (ingest.load_wide_csv, "survey_lines"),
    "load-posts": (ingest.load_posts, "feed_pages"),
    "load-images": (ingest.load_images, "image_files"),
    "load-mixed-images": (ingest.load_mixed_images, "image_files"),
    "load-grids": (ingest.load_grids, "terrains"),
    "rank-terms": (term_ranking.rank_dump, "article_lines"),
    "rank-terms-any-case": (term_ranking.rank_dump_in_any_case, "article_lines"),
    "build-index": (indexing.build_index, "article_lines"),
    "merge-into-index": (indexing.merge_into_index, "article_lines"),
    "group-anagrams": (anagrams.group_vocabulary, "article_lines", "word_list"),
    "title-anagrams": (anagrams.title_anagrams, "article_lines", "word_list"),
    "fit-language-codes": (compression.fit_language_codes, "documents"),
    "compress-dump": (compression.compress_dump, "article_lines"),
    "list-activities": (cohorts.list_activities, "survey_lines"),
    "summarize-respondents": (cohorts.summarize_respondents, "survey_lines"),
    "cohort-report": (cohorts.cohort_report, "survey_lines"),
    "split-postings": (postings.split_by_kind, "postings"),
    "merge-export": (postings.merge_export, "postings", "posting_lines"),
    "audit-threads": (postings.audit_threads, "postings"),
    "export-sorted": (postings.export_sorted, "postings"),
    "subject-report": (postings.subject_report, "postings"),
    "cluster-threads": (thread_clusters.cluster_threads, "posting_lines"),
    "cluster-thread-sample": (thread_clusters.cluster_thread_sample, "posting_lines"),
    "train-question-model": (thread_clusters.train_model, "postings"),
    "score-export": (thread_clusters.score_export, "posting_lines"),
    "cluster-embeddings": (embeddings.cluster_embeddings, "embeddings"),
    "rank-trending": (posts.rank_trending, "feed_pages"),
    "merge-feeds": (posts.store_merged_feeds, "feed_pages"),
    "export-posts": (posts.export_posts, "feed_pages"),
    "blur-images": (pictures.blur_files, "image_files"),
    "quantize-images": (pictures.quantize_files, "image_files"),
    "assemble-images": (pictures.assemble_images, "pixels"),
    "cluster-colours": (palettes.cluster_colours, "pixels"),
    "apply-shared-palette": (palettes.apply_shared_palette, "pixels"),
    "learn-palettes": (palettes.learn_image_palettes, "pixels"),
    "remove-outliers": (outliers.remove_outliers, "bodies"),
    "advance-snapshots": (motion.advance_snapshots, "bodies"),
    "solve-terrains": (routes.solve_terrains, "terrains"),
    "search-graph": (routes.search_graph, "edges"),
    "route-to-end-states": (routes.route_to_end_states, "edges"),
}
STREAM_JOBS = {
    "stream-latest-messages": (forms.latest_messages, "field_edits"),
    "stream-discriminants": (forms.discriminants, "field_edits"),
    "stream-corrected-changes": (forms.corrected_changes, "field_edits"),
    "stream-arriving-changes": (forms.changes_as_they_arrive, "field_edits"),
    "stream-term-ranking": (rankings.term_ranking, "article_lines"),
    "stream-best-scores": (rankings.best_answer_scores, "postings"),
    "stream-trending": (rankings.trending_posts, "feed_pages"),
    "stream-cohort-means": (rankings.cohort_means, "survey_lines"),
}

OPTION_HELP = {
    "closing": "characters dropped from the end of a line",
    "clusters": "number of clusters",
    "colours": "number of colours in a palette",
    "dimensions": "length of a complete vector",
    "distance": "how far out an outlier lies at least, in sizes of its snapshot",
    "expected_vectors": "fail unless exactly this many questions take part",
    "fraction": "chance of each thread to be kept",
    "grid_side": "cells along each side of a snapshot's grid",
    "integer_percent": "report 100 for a cluster of one term and 0 for a mixed one",
    "iterations": "number of k-means iterations",
    "keywords": "substrings that select a post",
    "max_iterations": "stop after this many iterations",
    "max_words": "most words in an anagram",
    "model": "the model.json that train-question-model wrote",
    "opening": "characters dropped from the start of a line",
    "png_folder": "also write each picture as a file into this folder",
    "radius": "pixels that the blur reaches in each direction",
    "seed": "seed of the random draws",
    "seeding": "rule for the starting colours: stride, density or lattice",
    "shift_below": "stop once the centres' squared moves sum to less than this",
    "snr_at_least": "stop once the signal-to-noise ratio reaches this",
    "speed": "how fast an outlier leaves at least, in escape velocities",
    "spread": "distance between neighbouring terms",
    "start": "the node to search from, instead of the smallest source",
    "steps": "number of time steps",
    "strict": "fail on unusable input instead of setting it aside",
    "terms": "the vocabulary, in order",
    "time_step": "length of a time step",
    "top": "number of posts to publish",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"millrace {job}").getOrCreate()
    try:
        result = (_run_batch if job in BATCH_JOBS else _run_stream)(spark, job, options)
    except (InputError, VerificationError) as error:
        print(f"{job}: {error}", file=sys.stderr)
        return 1
    result.show()
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="millrace")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job, (job_func, *input_names) in {**BATCH_JOBS, **STREAM_JOBS}.items():
        doc = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            job, help=doc.splitlines()[0], description=doc
        )
        if job in STREAM_JOBS:
            input_help = "a folder into which Parquet files are delivered"
            subparser.add_argument(
                "--every", help="keep running at this interval, like '1 minute'"
            )
        else:
            input_help = "a table if the path ends in .parquet, otherwise raw files"
        for name in input_names:
            subparser.add_argument(name, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's results"
        )
        _add_options(subparser, job_func)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job_func: Callable) -> None:
    hints = typing.get_type_hints(job_func)
    for name, parameter in inspect.signature(job_func).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY or hints[name] is Header:
            continue
        flag = "--" + name.replace("_", "-")
        required = parameter.default is parameter.empty
        if hints[name] is bool:
            subparser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
            continue
        show_default = not required and parameter.default is not None
        subparser.add_argument(
            flag,
            type=next(iter(typing.get_args(hints[name])), hints[name]),
            nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
            required=required,
            default=parameter.default,
            help=OPTION_HELP[name]
            + (" (default: %(default)s)" if show_default else ""),
        )


def _run_batch(spark: SparkSession, job: str, options: dict) -> DataFrame:
    job_func, *input_names = BATCH_JOBS[job]
    paths = [options.pop(name) for name in input_names]
    input_dfs = [
        read_input(spark, path, name) for path, name in zip(paths, input_names)
    ]
    for path, df in zip(paths, input_dfs):
        if "path" in df.columns:
            # Results reference whole-file inputs by ID, so write an ID-to-path lookup table.
            files = list_files_with_ids(spark, path, df.columns[0])
            store(files.select(df.columns[0], "path"), f"{options['output']}/files")
    return job_func(*input_dfs, **options)


def _run_stream(spark: SparkSession, job: str, options: dict) -> DataFrame:
    job_func, input_name = STREAM_JOBS[job]
    input_dir = options.pop(input_name)
    interval = options.pop("every")
    if "header" in inspect.signature(job_func).parameters:
        options["header"] = read_header(read_parquet(spark, input_dir, input_name))
    max_bytes = spark.conf.get(
        limits.BATCH_BYTES.setting, str(limits.BATCH_BYTES.default)
    )
    reader = create_stream_session(spark).readStream.option(
        "maxBytesPerTrigger", max_bytes
    )
    stream_job = job_func(
        reader.schema(SCHEMAS[input_name]).parquet(input_dir), **options
    )
    if interval:
        stream_job.follow(interval)
        return stream_job.result()
    return stream_job.catch_up()
