"""Queries that load, reshape and aggregate the wide-format time-use survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import cohorts as jobs
from millrace.jobs.ingest import load_wide_csv
from millrace.operators import cohorts
from millrace.plans.storage import make_scratch_path
from millrace.sources.quarantine import get_valid_rows
from millrace.sources.tables import read_table
from millrace.sources.wide_csv import Header, parse_rows, read_header

SUMMARY_VIEW = "respondent_summary"


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV into a typed table and return a profile of each column."""
    return load_wide_csv(
        _read_survey_lines(spark, data_dir), make_scratch_path(spark, "wide-table")
    )


def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's non-zero activities with their categories."""
    return jobs.list_activities(
        _read_survey_lines(spark, data_dir), make_scratch_path(spark, "activities")
    )


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours by activity category for each respondent, regardless of labour force status."""
    respondents_df, header = _read_respondents(spark, data_dir)
    return respondents_df.withColumns(cohorts.hours_by_category(header)).drop("cells")


def recode_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cohort labels to each respondent, regardless of labour force status."""
    respondents_df, header = _read_respondents(spark, data_dir)
    return respondents_df.withColumns(cohorts.cohort_labels(header)).drop("cells")


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cohort labels and daily hours for respondents in the labour force."""
    return jobs.summarize_respondents(
        _read_survey_lines(spark, data_dir), make_scratch_path(spark, "respondents")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the cohort schema on the respondent summary."""
    return cohorts.enforce_schema(
        _build_respondent_summary(spark, data_dir), cohorts.COHORT_SCHEMA
    )


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours per cohort."""
    return cohorts.rank_cohorts(
        cohorts.cohort_means(_build_respondent_summary(spark, data_dir))
    )


def cohort_means_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort means with Spark SQL over a view of the respondent summary."""
    return cohorts.cohort_means_from_view(
        _build_respondent_summary(spark, data_dir), SUMMARY_VIEW
    )


def cohort_means_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort means, validating the input and output schemas."""
    return cohorts.cohort_means_typed(_build_respondent_summary(spark, data_dir))


def survey_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from CSV lines to the stored cohort table."""
    return jobs.cohort_report(
        _read_survey_lines(spark, data_dir), make_scratch_path(spark, "cohorts")
    )


def _read_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_lines")


def _read_respondents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Header]:
    lines_df = _read_survey_lines(spark, data_dir)
    header = read_header(lines_df)
    return get_valid_rows(parse_rows(lines_df, header)), header


def _build_respondent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.filter_employable(
        cohorts.describe_respondents(*_read_respondents(spark, data_dir))
    )
