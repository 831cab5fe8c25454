"""Tests for the command-line interface of the corpus operators."""

import pytest
from pyspark.errors import AnalysisException

from millrace.llm import cli
from tests.support import table


def test_strip_boilerplate_groups_pages_by_url_host(spark, tmp_path, output):
    pages = [(i, f"https://www.one.example/{i}", f"menu\npage {i}") for i in range(5)]
    pages.append((5, "https://two.example/", "menu\npage 5"))
    table(spark, "doc_id long, url string, text string", pages).write.parquet(
        f"{tmp_path}/in"
    )
    cli.main(["strip-boilerplate", f"{tmp_path}/in", "--output", output])
    texts = [row.text for row in spark.read.parquet(output).orderBy("doc_id").collect()]
    assert texts == [*(f"page {i}" for i in range(5)), "menu\npage 5"]


def test_does_not_overwrite_existing_output(spark, documents, tmp_path, output):
    # The email address is fictitious.
    documents(["write to ann@one.example"]).write.parquet(f"{tmp_path}/in")
    command = ["mask-personal-data", f"{tmp_path}/in", "--output", output]
    cli.main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
    assert spark.read.parquet(output).first().text == "write to <email>"
