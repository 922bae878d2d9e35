"""Tests for license detection and inheritance on a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from clonoseek.llm import licenses
from clonoseek.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from clonoseek.llm.licenses import UNRECOGNISED, scan_licenses
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


def longest(license_id):
    return max((text for name, text in TEMPLATES if name == license_id), key=len)


def make_files_df(spark, rows):
    return spark.createDataFrame([row[:2] for row in rows], "path string, text string")


APACHE_HEADER = textwrap.indent(textwrap.fill(longest("Apache-2.0"), 50), "# ")
MIT_FILE = f"Copyright 2020 Some One. All rights reserved.\n\n{longest('MIT')}"

# Each case is (path, text, expected license, expected origin, expected source file).
FILE_TREE_CASES = [
    ("a/LICENSE", MIT_FILE, "MIT", "license_file", "a/LICENSE"),
    ("a/x/y/deep.py", "print()", "MIT", "inherited", "a/LICENSE"),
    ("a/x/y/deep.py", "print()", "MIT", "inherited", "a/LICENSE"),
    ("/a//empty", None, "MIT", "inherited", "a/LICENSE"),
    (
        "a/license_check.py",
        "The right licence for a dog is cheap.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    (
        "a/own.py",
        f"# Copyright 2021 Some One\n{APACHE_HEADER}\n\nimport os",
        "Apache-2.0",
        "notice",
        "a/own.py",
    ),
    (
        "a/tag.c",
        "int x;\r\n// SPDX-License-Identifier: GPL-2.0\r\n",
        "GPL-2.0",
        "notice",
        "a/tag.c",
    ),
    (
        "a/long.txt",
        f"{EDGE_CASE_TEXTS[-1]}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "a/long.txt",
    ),
    (
        "a/closed.txt",
        "All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "notice",
        "a/closed.txt",
    ),
    (
        "a/v/COPYING.txt",
        longest("BSD-3-Clause"),
        "BSD-3-Clause",
        "license_file",
        "a/v/COPYING.txt",
    ),
    (
        "a/v/LICENSE-2",
        longest("BSD-2-Clause"),
        "BSD-2-Clause",
        "license_file",
        "a/v/LICENSE-2",
    ),
    (
        "a/v/w/lib.c",
        "",
        "BSD-2-Clause AND BSD-3-Clause",
        "inherited",
        "a/v/COPYING.txt",
    ),
    ("a/u/licence.md", None, UNRECOGNISED, "license_file", "a/u/licence.md"),
    ("a/u/data", EDGE_CASE_TEXTS[-2], UNRECOGNISED, "inherited", "a/u/licence.md"),
    ("ab/other", EDGE_CASE_TEXTS[5], None, "none", None),
    (
        None,
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        "notice",
        None,
    ),
    (None, None, None, "none", None),
]


def test_notices_and_inheritance(spark, at_scale):
    sibling_cases = [
        (f"a/x/{n}", "", "MIT", "inherited", "a/LICENSE") for n in range(60)
    ]
    files_df = make_files_df(spark, FILE_TREE_CASES + sibling_cases).selectExpr(
        "*", "7 AS file", "8 AS license"
    )
    result_df = scan_licenses(files_df, keep=["file", "license"]).drop("cosine")
    assert_rows(
        result_df,
        [
            (path, 7, *expected)
            for path, _, *expected in FILE_TREE_CASES + sibling_cases
        ],
    )


def test_headers_with_blank_lines_are_scored_as_one_notice(spark):
    rows = [("LICENSE", longest("MIT"), "MIT")]
    for license_id in ("ISC", "BSD-2-Clause", "BSD-3-Clause"):
        for i, separator in enumerate(["\n\n", "\r\n \r\n\r\n\r\n"]):
            header = re.sub(r"(?<=[.:])\n", separator, longest(license_id))
            rows.append(
                (
                    f"{license_id}/{i}.md",
                    separator.join(["word " * 500, "A tool.", header, "Run it."]),
                    license_id,
                )
            )
        rows.append(
            (
                f"{license_id}/spaced.py",
                longest(license_id).replace("\n", "\n\n"),
                license_id,
            )
        )
    result_df = scan_licenses(make_files_df(spark, rows)).select(
        "path", "license", "cosine"
    )
    assert_rows(result_df, [(path, license_id, 1.0) for path, _, license_id in rows])


def test_cosine_matches_dense_reference_and_root_license_is_inherited(spark):
    templates = [
        ("A", "licence to copy copy freely"),
        ("A", "free licence"),
        ("B", "licence to look only"),
    ]
    text = "A licence to copy, to copy and to look"

    def compute_tfidf(document):
        weights = {}
        for term, n in Counter(re.findall(r"\w+", document.lower())).items():
            licenses_with_term = {
                license_id
                for license_id, template in templates
                if term in template.split()
            }
            weights[term] = (1 + math.log(n)) * (
                1 + math.log(3 / (1 + len(licenses_with_term)))
                if licenses_with_term
                else 1
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine, best_license_id = max(
        (
            sum(
                weight * compute_tfidf(text).get(term, 0)
                for term, weight in compute_tfidf(template).items()
            ),
            license_id,
        )
        for license_id, template in templates
    )
    for row in scan_licenses(
        make_files_df(spark, [("LICENSE", text), ("x/y", "")]), templates, 0.1
    ).collect():
        assert (row.license, row.cosine) == (
            best_license_id,
            pytest.approx(cosine, abs=1e-6),
        )


def test_empty_table(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    monkeypatch.setattr(licenses, "materialise", lambda df: df)
    scan_licenses(
        spark.range(9).selectExpr("string(id) AS path", "string(id) AS text")
    ).explain()
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
