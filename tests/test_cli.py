"""Tests for running jobs on raw files and tables from the command line."""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace import cli
from millrace.queries import articles_sql, cohorts_sql
from millrace.sources.files import read_input, read_lines
from tests import plain_png
from tests.awkward_tables import make_article_line
from tests.support import write_files, settings


def run(job, output, *args):
    assert cli.main([job, "--output", output, *args]) == 0


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, any_plan):
    lines = [f"line {n}" if n % 9 else "" for n in range(400)]
    files = {
        "b.txt": "\n".join(lines[50:390]) + "\n",
        "a.txt": "\r\n".join(lines[:50]),
        "c.txt.gz": gzip.compress("\n".join(lines[390:]).encode()),
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, small_split_conf):
        numbered_lines = read_lines(spark, write_files(tmp_path, files)).collect()
    assert sorted(numbered_lines) == list(enumerate(lines))


def test_word_list_is_read_without_normalization(spark, tmp_path):
    # The last line is deliberately not UTF-8.
    input_dir = write_files(tmp_path, {"words": b"Tea \n\n\xff"})
    words_df = read_input(spark, input_dir, "word_list")
    assert sorted(words_df.collect()) == [
        (0, "Tea "),
        (1, ""),
        (2, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_every_batch_job_runs_on_tables(awkward, output):
    def run_on_tables(job):
        input_paths = [
            f"{awkward.folder}/{name}.parquet" for name in cli.BATCH_JOBS[job][1:]
        ]
        run(job, f"{output}/{job}", *input_paths)
        assert os.listdir(f"{output}/{job}")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_on_tables, cli.BATCH_JOBS.keys() - {"score-export"}))


def test_trained_model_scores_csv_files(awkward, tmp_path, output):
    export_dir = write_files(
        tmp_path / "in", {"1.csv": "1,1,,,0,Java\n2,2,,1,7\n", "2.csv": "1,1,,,0,PHP\n"}
    )
    run("train-question-model", output, f"{awkward.folder}/postings.parquet")
    run("score-export", output, export_dir, "--model", f"{output}/model.json")
    assert awkward.spark.read.parquet(f"{output}/questions").first()[:3] == (
        1,
        "Java",
        7,
    )


def test_rank_terms_reads_text_dump(spark, tmp_path, output):
    dump_dir = write_files(
        tmp_path / "in",
        {
            "dump.dat": f"{make_article_line('A', 'Go Ada')}\n{make_article_line('B', 'Go')}\n"
        },
    )
    run("rank-terms", output, dump_dir, "--strict", "--terms", "Go", "Ada")
    assert spark.read.parquet(f"{output}/ranking").collect() == [
        ("Go", 2, 1),
        ("Ada", 1, 2),
    ]


def test_cohort_report_handles_header_in_each_csv_file(spark, tmp_path, output):
    header = "id,telfs,tesex,teage,t05\n"
    files = {"1.csv": header + "a,1,1,30,60\n", "2.csv": header + "b,1,1,30,120\n"}
    run("cohort-report", output, write_files(tmp_path / "in", files))
    assert spark.read.parquet(f"{output}/cohorts").first().work == 1.5


def test_rank_trending_reads_one_directory_per_feed(spark, tmp_path, output):
    page_template = '[\n{{"text": "iPad", "retweets": {}}}\n]'
    retweet_counts = {"zed/2.json": 3, "zed/1.json": 2, "abe/0.json": 9}
    pages = {
        name: page_template.format(count) for name, count in retweet_counts.items()
    }
    run("rank-trending", output, write_files(tmp_path / "in", pages))
    assert spark.read.parquet(f"{output}/ranking").collect() == [("iPad", "zed", 2, 1)]


def test_blur_images_reads_and_writes_png_directories(spark, tmp_path, output):
    files = {"a.txt": "no picture", "b.png": plain_png.encode([[(1, 2, 3)]])}
    relative_png_dir = os.path.relpath(tmp_path / "my png")
    run(
        "blur-images",
        output,
        write_files(tmp_path / "in", files),
        "--png-folder",
        relative_png_dir,
    )
    (png_path,) = tmp_path.glob("my png/run-*/1.png")
    assert plain_png.decode(png_path.read_bytes()) == [[(1, 2, 3, 255)]]
    assert dict(spark.read.parquet(f"{output}/files").collect())[1].endswith(
        "/in/b.png"
    )


def test_solve_terrains_reads_one_terrain_per_file(spark, tmp_path, output):
    run("solve-terrains", output, write_files(tmp_path / "in", {"a": "So\n-T\n"}))
    assert spark.read.parquet(f"{output}/routes").collect() == [
        (0, "solved", 2, ["Right", "Down"])
    ]


def test_title_anagrams_requires_word_list(spark, tmp_path, output, capsys):
    write_files(tmp_path, {"dump": make_article_line("tea", ""), "words": "a\ne\nt\n"})
    command = [
        "title-anagrams",
        f"{tmp_path}/dump",
        "--output",
        output,
        "--max-words",
        "3",
    ]
    assert cli.main([*command, f"{tmp_path}/nowhere"]) == 1
    assert "word_list input is missing" in capsys.readouterr().err
    assert cli.main([*command, f"{tmp_path}/words"]) == 0
    assert spark.read.parquet(f"{output}/anagrams").count() == 6


@pytest.mark.parametrize(
    "job, sql",
    [
        ("stream-term-ranking", articles_sql.TERM_RANKING),
        ("stream-cohort-means", cohorts_sql.COHORT_MEANS),
    ],
    ids=["terms", "cohorts"],
)
def test_streaming_jobs_process_all_available_input(awkward, output, job, sql):
    awkward.read(cli.STREAM_JOBS[job][1]).write.parquet(f"{output}/inbox")
    run(job, output, f"{output}/inbox")
    awkward.assert_matches(awkward.spark.read.parquet(f"{output}/result/*"), sql)
