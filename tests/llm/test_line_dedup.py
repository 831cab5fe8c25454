"""Tests for per-host boilerplate line removal."""

from collections import Counter

from millrace.llm.line_dedup import boilerplate_report, drop_boilerplate, url_host
from tests.support import assert_same_rows, table


def test_detects_boilerplate_by_fraction_of_host_pages(spark, any_plan):
    pages = [
        (1, "https://www.A.example/1", "menu\none\n\nmenu\nhalf", "one\n\nhalf"),
        (2, "http://a.example/2", " menu\r\n\ntwo\nhalf", "\ntwo\nhalf"),
        (
            3,
            "http://a.example/3",
            "thrice\nthrice\n\nthrice\nmenu",
            "thrice\nthrice\n\nthrice",
        ),
        (4, "http://a.example/4", None, None),
        (5, "http://b.example/", "menu", "menu"),
        (6, None, "legal\nsix", "six"),
        (7, "no url", "legal", ""),
    ]
    docs = table(spark, "doc_id long, url string, text string, site string", pages)
    report = boilerplate_report(docs, url_host("url"), max_ratio=0.5, min_pages=2)
    assert_same_rows(
        report.select("doc_id", "text").collect(), [(p[0], p[3]) for p in pages]
    )


def test_report_matches_reference_counts(sample, corpus):
    rows = sample.sql(
        "SELECT doc_id, source, string_split(text, chr(10)) FROM documents"
    )
    counts = Counter(
        (host, line) for _, host, lines in rows for line in set(map(str.strip, lines))
    )
    expected = []
    for doc_id, host, lines in rows:
        remaining = [
            line for line in lines if not line.strip() or counts[host, line.strip()] < 2
        ]
        expected.append(
            (doc_id, "\n".join(remaining), len(lines), len(lines) - len(remaining))
        )
    assert any(removed for *_, removed in expected)
    assert_same_rows(boilerplate_report(corpus, min_pages=2).collect(), expected)


def test_drops_boilerplate_only_pages_and_keeps_edge_case_rows(documents, odd_rows):
    docs = documents([*odd_rows, *[(1, "menu\n")] * 4, (2, "menu\nbody")])
    clean_df = drop_boilerplate(docs)
    assert clean_df.columns == docs.columns
    expected = documents([*odd_rows, (2, "body")]).drop("n_chars")
    assert_same_rows(clean_df.drop("n_chars").collect(), expected.collect())
    assert drop_boilerplate(documents([])).collect() == []
