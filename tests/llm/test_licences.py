"""Tests for licence detection and inheritance through a directory tree."""

import textwrap

from millrace.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from millrace.llm.licences import scan_licences
from tests.support import assert_same_rows, table

FILES_SCHEMA = "doc_id long, path string, text string"
LICENCE_TEXTS = dict(reversed(TEMPLATES))


def scan(spark, files, **options):
    rows = [(i, path, text, "mine") for i, (path, text) in enumerate(files.items())]
    licences_df = scan_licences(
        table(spark, f"{FILES_SCHEMA}, file string", rows), **options
    )
    return {row.path: (row.licence, row.found_in) for row in licences_df.collect()}


def test_detects_correct_licence_for_every_template(spark):
    files = {f"{i}/LICENSE": text for i, (_, text) in enumerate(TEMPLATES)}
    expected = {path: (licence, path) for path, (licence, _) in zip(files, TEMPLATES)}
    assert scan(spark, files) == expected


def test_file_uses_own_licence_or_inherits_from_nearest_ancestor(spark):
    # The copyright holders are fictitious.
    header = textwrap.indent(textwrap.fill(LICENCE_TEXTS["Apache-2.0"], 50), "# ")
    code = f"# Copyright 2019 Acme. All rights reserved.\n#\n{header}\n\nx = 1"
    mit = f"Copyright (c) 2020 Ann Other\n\n{textwrap.fill(LICENCE_TEXTS['MIT'])}\n\nNo warranty."
    files = {
        "repo/LICENSE": (mit, "MIT", "repo/LICENSE"),
        "repo/a/b/plain.py": ("print('the license is due')", "MIT", "repo/LICENSE"),
        "repo/a/own.py": (code, "Apache-2.0", "repo/a/own.py"),
        "repo/a/LICENSE.md": ("Ask us first.", "MIT", "repo/LICENSE"),
        "repo/vendor/COPYING": (
            LICENCE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "repo/vendor/COPYING",
        ),
        "repo/vendor/LICENSE-ISC": (
            LICENCE_TEXTS["ISC"],
            "ISC",
            "repo/vendor/LICENSE-ISC",
        ),
        "/repo//vendor/x/null.c": (None, "GPL-2.0", "repo/vendor/COPYING"),
        "repo-2/empty": ("", None, None),
        "long": ("word " * 100_000 + "\nAll rights reserved.", RIGHTS_RESERVED, "long"),
        None: ("Licenced under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
    }
    actual = scan(spark, {path: text for path, (text, *_) in files.items()})
    assert actual == {path: tuple(expected) for path, (_, *expected) in files.items()}


def test_duplicate_rows_inherit_custom_template_licence_from_root(spark):
    templates = table(
        spark, "licence string, text string", [("Tea", "owe us tea"), (None, None)]
    )
    rows = [(1, "LICENSE", "You owe us tea"), (None, "a/b", "x"), (None, "a/b", "x")]
    files = table(spark, FILES_SCHEMA, rows)
    actual = scan_licences(files, templates, cues=["owe"], min_similarity=0.4)
    expected = [
        (1, "Tea", 0.5, False),
        (None, "Tea", 0.5, True),
        (None, "Tea", 0.5, True),
    ]
    assert_same_rows(actual.drop("path", "found_in").collect(), expected)


def test_empty_input_returns_no_licences(spark):
    assert scan(spark, {}) == {}
