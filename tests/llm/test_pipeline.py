"""End-to-end tests for the corpus pipeline and the properties shared by its operators."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.licences import scan_licences
from millrace.plans import workspace
from millrace.plans.storage import make_scratch_path
from tests.llm import plain
from tests.support import assert_same_rows, simulate_executor_loss


def test_each_stage_processes_output_of_previous_stage(
    sample, documents, odd_rows, output
):
    ((item,),) = sample.sql(
        f"SELECT min(text) FROM '{sample.folder}/benchmark.parquet'"
    )
    bodies = [plain.generate_words(i, 200) for i in range(8)]
    texts = ["menu\n" + " ".join(body) for body in bodies]
    texts += [
        " ".join(plain.replace_words(bodies[0], 50)),
        f"{' '.join(plain.generate_words(9, 99))} {item}",
    ]
    texts += ["menu", "123"]
    docs = documents(
        [*((i, text, "aa", "web") for i, text in enumerate(texts)), *odd_rows]
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(sample.spark, docs, sample.folder).write.parquet(f"{output}/{name}")
        docs = sample.spark.read.parquet(f"{output}/{name}")
        assert docs.columns == columns
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.dropna(subset="doc_id").collect())
        )

    assert ids_by_stage[:4] == [
        [*range(11), 904, 905, 905],
        [*range(10), 904, 905, 905],
        [*range(8), 9, 904, 905],
        [*range(8), 904, 905],
    ]
    mixed = (
        docs.where("source = 'web'")
        .select("doc_id", "text", "n_chars", "copy")
        .collect()
    )
    cleaned = enumerate(map(" ".join, bodies))
    assert_same_rows(
        mixed, [(i, text, len(text), copy) for i, text in cleaned for copy in (1, 2)]
    )


def test_run_cleans_up_intermediate_scratch_data(sample):
    mixed = sample.run(corpus_pipeline.run).collect()
    assert len({(row.text, row.copy) for row in mixed}) == len(mixed) > 200
    assert not list(
        Path(make_scratch_path(sample.spark, "any")).parent.glob("corpus-*")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(sample, documents, name, stage):
    assert stage(sample.spark, documents([]), sample.folder).collect() == []


def test_near_duplicate_grouping_tolerates_executor_loss_at_each_step(
    sample, texts, monkeypatch
):
    original_save = workspace.Workspace.save

    def save_after_executor_loss(*args):
        simulate_executor_loss(sample.spark)
        return original_save(*args)

    monkeypatch.setattr(workspace.Workspace, "save", save_after_executor_loss)
    actual = sample.run(queries.near_duplicate_groups).collect()
    assert_same_rows(actual, plain.find_near_duplicate_groups(texts, 2))


def test_scan_plans_have_no_python_udfs_or_cross_joins(sample, corpus, saved_steps):
    native_queries = queries.benchmark_contamination, queries.texts_without_boilerplate
    results = [
        sample.run(query) for query in (*native_queries, queries.personal_data_spans)
    ]
    results.append(scan_licences(corpus.withColumnRenamed("source", "path")))
    assert saved_steps
    for result in *results, *saved_steps:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
