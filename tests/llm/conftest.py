"""Document fixtures for the corpus operator tests."""

import pytest

from millrace.llm.tables import SCHEMAS, read_corpus_table
from millrace.plans import workspace
from tests.llm.plain import generate_words
from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row count line place seed size score copy kept spans guess origin".split()
)


@pytest.fixture(scope="session")
def corpus(sample):
    """The generated documents."""
    return read_corpus_table(sample.spark, sample.folder, "documents")


@pytest.fixture(scope="session")
def texts(sample):
    """The ids and texts of the generated documents, ordered by id."""
    return sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id")


@pytest.fixture(scope="session")
def documents(spark):
    """Factory for documents with conflicting extra columns, from texts or ``id, text, lang, source``."""

    def build_documents(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        rows = [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows]
        docs_df = table(spark, SCHEMAS["documents"], rows, partitions)
        return docs_df.selectExpr(
            "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
        )

    return build_documents


@pytest.fixture
def saved_steps(monkeypatch):
    """The intermediate DataFrames that operators write to the workspace during the test, in order."""
    written_dfs, original_write = [], workspace._write

    def record_and_write(df, *args):
        written_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_write", record_and_write)
    return written_dfs


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, duplicate rows, and rows with a null id."""
    duplicate_text = " ".join(generate_words("repeated", 90))
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\x0b\x0c"),
        (904, " ".join(generate_words("long", 50_000))),
        (905, duplicate_text),
        (905, duplicate_text),
        (None, "Ünï \N{ROCKET} cödé Text"),
        (None, None),
    ]
