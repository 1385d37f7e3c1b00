"""Tests for license template matching and license inheritance from parent directories."""

import math
import re
import textwrap
from collections import Counter

import pytest

from courtledger.llm.license_scan import (
    UNRECOGNISED_LICENSE,
    match_templates,
    scan_licenses,
)
from courtledger.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_matches_every_template_as_wrapped_comment_within_other_text(spark):
    def format_as_comment(notice):
        return textwrap.indent(
            textwrap.fill(notice.upper(), 40, break_on_hyphens=False), " * "
        )

    cases = [
        (spdx, f"{generate_text(1)}\n{format_as_comment(text)}\n{generate_text(2)}")
        for spdx, text in TEMPLATES
    ]
    header = f"Copyright 2031 Ann Example. All rights reserved.\n{dict(TEMPLATES)['BSD-3-Clause']}"
    cases += [
        ("BSD-3-Clause", header.replace("the copyright holder", "Example Ltd")),
        ("MIT", f"All rights reserved. {generate_text(3, 100_000)} {MIT}"),
        (RIGHTS_RESERVED, "(c) Ann. All rights reserved."),
        (
            None,
            "The terms of the treaty were under the table, in the first version of the story.",
        ),
        (None, "A driving license is required by law, and so is a copy of the form."),
    ]
    actual = match_templates(
        documents(spark, enumerate(text for _, text in cases))
    ).collect()
    assert [row.license for row in sorted(actual)] == [spdx for spdx, _ in cases]


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = [
        ("A", "free to use and free to share"),
        ("B", "not free to use at all"),
    ]
    passage = "free to use it and free to share"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freqs = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(2 / doc_freqs.get(term, 2)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        w * vectorize(templates[0][1]).get(term, 0)
        for term, w in vectorize(passage).items()
    )
    (actual,) = match_templates(
        documents(spark, [(1, passage)]), templates=templates
    ).collect()
    assert (actual.license, actual.cosine) == ("A", pytest.approx(expected))


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark):
    cases = [
        ((1, "r", "LICENSE", MIT), ("MIT", "own", None)),
        ((2, "r", "src/deep/er/a.py", None), ("MIT", "inherited", "")),
        ((3, "r", "src/b.py", APACHE), ("Apache-2.0", "own", None)),
        ((4, "r", "lib/LICENSE-MIT", MIT), ("MIT", "own", None)),
        ((5, "r", "lib/Copying.txt", APACHE), ("Apache-2.0", "own", None)),
        ((6, "r", "/lib//./x/c.py", ""), ("Apache-2.0 AND MIT", "inherited", "lib")),
        ((7, "r", "library/d.py", "code"), ("MIT", "inherited", "")),
        (
            (8, "r", "vendor/LICENSE.md", "Ask us first."),
            (UNRECOGNISED_LICENSE, "inherited", "vendor"),
        ),
        (
            (9, "r", "vendor/e.py", "code"),
            (UNRECOGNISED_LICENSE, "inherited", "vendor"),
        ),
        ((10, "other", "license.py", MIT), ("MIT", "own", None)),
        ((11, "other", "f.py", "code"), (None, "none", None)),
        ((12, None, "LICENSE", MIT), ("MIT", "own", None)),
        ((13, None, "g.py", "code"), (None, "none", None)),
        ((None, "r", None, "code"), (None, "none", None)),
        ((15, "r", "", "code"), (None, "none", None)),
    ] * 2
    files_df = spark.createDataFrame([file for file, _ in cases], FILES_SCHEMA)
    actual_df = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS folder", "3 AS cosine")
    )
    assert_same_rows(
        actual_df.select("doc_id", "license", "origin", "license_directory"),
        [(file[0], *expected) for file, expected in cases],
    )
    assert (
        scan_licenses(spark.createDataFrame([(None,) * 4], FILES_SCHEMA)).first().origin
        == "none"
    )
    empty_df = scan_licenses(files_df.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == actual_df.dtypes


def test_all_licenses_in_a_file_are_detected_and_inherited(spark):
    noncommercial = "This work is licensed under CC BY-NC 4.0."
    combined = "CC-BY-NC-4.0 AND MIT"
    templates_by_spdx = dict(TEMPLATES)
    cases = [
        (
            "LICENSE",
            f"{MIT} {generate_text(1)} {noncommercial} {generate_text(2)} All rights reserved.",
            combined,
        ),
        ("a.py", "code", combined),
        ("b.py", f"{MIT}\n{noncommercial}", combined),
        ("c.py", f"{MIT} {generate_text(3)} {MIT}", "MIT"),
        (
            "lib/LICENSE",
            f"{templates_by_spdx['MIT']}\n\n{templates_by_spdx['BSD-3-Clause']}",
            "BSD-3-Clause AND MIT",
        ),
        ("lib/COPYING", f"{MIT} {APACHE}", "Apache-2.0 AND MIT"),
        ("lib/d.py", "code", "Apache-2.0 AND BSD-3-Clause AND MIT"),
    ]
    files_df = spark.createDataFrame(
        [(1, "r", path, text) for path, text, _ in cases], FILES_SCHEMA
    )
    expected = [(path, license) for path, _, license in cases]
    assert_same_rows(scan_licenses(files_df).select("path", "license"), expected)
