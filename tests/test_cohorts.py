"""Tests for wide CSV ingestion and cohort means."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from millrace.errors import InputError
from millrace.jobs import cohorts as jobs
from millrace.jobs.ingest import load_wide_csv
from millrace.operators import cohorts
from millrace.sources.wide_csv import Header, from_wide_table
from tests.support import table

CODE_COLUMNS_HEADER = "id,telfs,tesex,teage"


def make_survey_lines_df(spark, *lines):
    return table(spark, "survey_lines", list(enumerate(lines)))


def make_summary_df(spark, *hours):
    rows = [("working", "male", "young", h, 0.0, 0.0) for h in hours]
    return table(spark, cohorts.COHORT_SCHEMA.toNullable().toDDL(), rows)


def test_columns_are_categorized_by_prefix():
    header = Header(
        tuple("t01 t010101 t180101 t050101 t180501 t180201 t500101 T01".split())
    )
    assert cohorts.columns_by_category(header) == {
        "primary_needs": ["t010101", "t180101"],
        "work": ["t050101", "t180501"],
        "other": ["t180201"],
    }


@pytest.mark.parametrize(
    "minutes, hours",
    [
        ([3], 0.1),
        ([-3], -0.1),
        ([2.999999], 0.0),
        ([2.9999999996], 0.0),
        ([21], 0.4),
        ([0.1, 8.7, 0.2], 0.1),
        ([68, 70], 1.2),
    ],
)
def test_means_round_exactly_and_half_away_from_zero(spark, minutes, hours):
    means_df = cohorts.cohort_means(make_summary_df(spark, *(m / 60 for m in minutes)))
    assert means_df.first().primary_needs == hours


def test_report_handles_very_large_value(spark, output):
    lines_df = make_survey_lines_df(
        spark, f"{CODE_COLUMNS_HEADER},t05", "a,1,1,30,12" + "0" * 29, "b,1,1,30,6"
    )
    assert jobs.cohort_report(lines_df, output).first().work == pytest.approx(1e28)


def test_category_without_columns_has_zero_hours(spark, output):
    means_df = jobs.cohort_report(
        make_survey_lines_df(spark, f"{CODE_COLUMNS_HEADER},t05", "a,1,1,30,90"), output
    )
    assert means_df.collect() == [("working", "male", "active", 0.0, 1.5, 0.0, 1)]


def test_report_previews_twenty_rows(awkward, output):
    jobs.cohort_report(awkward.read("survey_lines"), output)
    input_preview, summary_preview = (
        Path(output, f"{name}-preview.csv").read_text().splitlines()
        for name in ("input", "summary")
    )
    assert len(input_preview) == len(summary_preview) == 21
    assert set(input_preview) <= {line for _, line in awkward.sql("FROM survey_lines")}
    assert (
        summary_preview[0] == "line_no,case_id,working,sex,age,primary_needs,work,other"
    )
    assert {line.count(",") for line in summary_preview} == {7}


def test_activities_job_lists_columns_by_category(spark, output):
    jobs.list_activities(
        make_survey_lines_df(spark, "id,t01,t03,t02,x", "a,0,1,2,3"), output
    )
    report = Path(output, "families.txt").read_text()
    assert report == "primary_needs: t01 t03\nwork: \nother: t02\n"


@pytest.mark.parametrize(
    "job, lines, complaint",
    [
        (jobs.cohort_report, ["id,telfs,teage"], "lacks the column tesex"),
        (jobs.list_activities, ["id,t01,t02,t01"], "more than once"),
        (load_wide_csv, [], "no header"),
    ],
)
def test_rejects_invalid_headers(spark, output, job, lines, complaint):
    with pytest.raises(InputError, match=complaint):
        job(make_survey_lines_df(spark, *lines), output)


def test_load_wide_csv_accepts_arbitrary_column_names(spark, output):
    profile_df = load_wide_csv(
        make_survey_lines_df(spark, "a,A,a,,a_1,b c.`", "007,1,2,3,4,5"), output
    )
    assert [row.column_name for row in profile_df.collect()] == [
        "a",
        "A",
        "a",
        "",
        "a_1",
        "b c.`",
    ]
    assert spark.read.parquet(f"{output}/table").collect() == [
        ("007", 1.0, 2.0, 3.0, 4.0, 5.0)
    ]


@pytest.mark.parametrize("width", [0, 2000])
def test_load_wide_csv_accepts_any_column_count(spark, output, width):
    lines_df = make_survey_lines_df(
        spark, "id" + "".join(f",c{i}" for i in range(width)), "x" + ",1.5" * width
    )
    profile = load_wide_csv(lines_df, output, strict=True).collect()
    assert [(row.respondents, row.total) for row in profile] == [(1, None)] + [
        (1, 1.5)
    ] * width


def test_summarizes_typed_wide_table(spark):
    schema = "id string, telfs int, tesex int, teage double, t05 double"
    wide_df = table(spark, schema, [("a", 3, 2, 22.5, 1.2e9)])
    (row,) = cohorts.describe_respondents(*from_wide_table(wide_df)).collect()
    assert row == ("a", "not working", "female", "young", 0.0, 2e7, 0.0, True)


def test_cohort_means_from_view_uses_given_view_name(spark):
    means_df = cohorts.cohort_means_from_view(
        make_summary_df(spark, 1.0, 2.0), "my respondents"
    )
    assert spark.table("`my respondents`").count() == 2
    assert (
        means_df.collect()
        == spark.sql(cohorts.cohort_means_query("my respondents")).collect()
    )


def test_enforce_schema_selects_columns_by_name(spark):
    df = make_summary_df(spark, 1.0)
    reordered_df = df.select(lit("extra"), *reversed(df.columns))
    assert (
        cohorts.enforce_schema(reordered_df, cohorts.COHORT_SCHEMA).collect()
        == df.collect()
    )


def test_rejects_missing_mistyped_or_null_fields(spark):
    with pytest.raises(InputError, match="work is missing"):
        cohorts.cohort_means_typed(make_summary_df(spark, 1.0).drop("work"))
    with pytest.raises(InputError, match="work is int, not double"):
        cohorts.cohort_means_typed(
            make_summary_df(spark, 1.0).withColumn("work", lit(1))
        )
    with pytest.raises(PySparkException, match="primary_needs is null"):
        cohorts.cohort_means_typed(make_summary_df(spark, 1.0, None)).collect()
