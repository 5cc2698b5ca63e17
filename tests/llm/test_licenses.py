"""Tests for license detection on notices that differ from the templates. Projects are fictional."""

import pytest

from orderlake.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

LICENSE_NOTICES = {
    "Widgets is distributed under the MIT license, see LICENSE.txt.": "MIT",
    " * Licensed under the Apache\n * License, Version 2.0": "Apache",
    "You may share it under the GNU General Public License, version 2 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License.": "LGPL",
    "Our server is available under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "See https://creativecommons.org/licenses/by/4.0/ for details.": "CC-BY",
    "(c) 2031 Widgets Ltd. ALL RIGHTS RESERVED": "proprietary",
}
NON_MATCHING_TEXTS = [
    "Licensed under the Widgets Source License, Version 2.0.",
    "The general public was under the impression that a license is free.",
    "He reserved all the tables, and knows his rights.",
    "License MIT the under released.",
]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_texts = [
        *map(prose, range(30)),
        *["Released under the MIT License."] * 10,
        None,
    ]
    return fit_license_model(documents(spark, unlabelled_texts))


def test_classifies_notices_by_family_and_leaves_similar_sentences_unknown(
    spark, model
):
    texts = [
        f"{prose(1)}\n{text}\n\n{prose(2)}"
        for text in [*LICENSE_NOTICES, *NON_MATCHING_TEXTS]
    ]
    result = collect_sorted_by_id(scan_licenses(documents(spark, texts), model))
    assert [row["license"] for row in result] == [
        *LICENSE_NOTICES.values(),
        *[UNKNOWN] * len(NON_MATCHING_TEXTS),
    ]
    for row in result[: len(LICENSE_NOTICES)]:
        (finding,) = row["findings"]
        assert finding["paragraph"] == 1 and 0.5 < finding["probability"] <= 1


def test_scans_all_paragraphs_and_confirms_only_template_matches(spark, model):
    footer = "Released under the MIT License.\nAll rights reserved.\nGNU Affero, public license."
    long_text = "\n".join([*map(prose, range(500)), footer])
    (row,) = collect_sorted_by_id(scan_licenses(documents(spark, [long_text]), model))
    findings = [
        (finding["paragraph"], finding["confirmed"]) for finding in row["findings"]
    ]
    assert findings == [(500, True), (501, True), (502, False)]
    assert row["licenses"] == ["MIT", "proprietary"]


def test_reports_all_notices_in_paragraph_without_matching_similar_families(
    spark, model
):
    gpl, lgpl = (
        f"under the GNU {variant} Public License"
        for variant in ("General", "Lesser General")
    )
    apache = "Licensed under the Apache License, Version 2.0"
    expected = {
        f"{apache} or under the MIT License": ["Apache", "MIT"],
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0": [
            "Apache",
            "MIT",
        ],
        f"The tool comes {gpl} and the library {lgpl}": ["GPL", "LGPL"],
        "GNU Affero, Affero General, AGPL 3: no, it is under the ISC License": ["ISC"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC"],
        **{text: [family] for text, family in LICENSE_NOTICES.items()},
    }
    result = collect_sorted_by_id(
        scan_licenses(documents(spark, list(expected)), model)
    )
    assert [row["licenses"] for row in result] == list(expected.values())
    assert all(row["license"] in row["licenses"] for row in result)


def test_longer_template_takes_precedence_over_nested_match(spark):
    short_template = "For use within the company"
    templates = {
        "house": [short_template],
        "partners": [f"{short_template} and by its partners"],
    }
    model = fit_license_model(documents(spark, []), templates)
    docs_df = documents(spark, [text for (text,) in templates.values()])
    result = collect_sorted_by_id(scan_licenses(docs_df, model))
    assert [row["licenses"] for row in result] == [["house"], ["partners"]]


def test_edge_case_texts_have_no_findings_and_scan_is_single_native_pass(
    spark, model, capsys
):
    scanned_df = scan_licenses(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), model
    )
    scanned_df.explain()
    plan = capsys.readouterr().out
    result = collect_sorted_by_id(scanned_df)

    assert all((row["license"], row["findings"]) == (UNKNOWN, []) for row in result)
    assert_clashing_columns_preserved(result)
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_fits_custom_families_with_empty_corpus(spark):
    empty_df = documents(spark, [])
    model = fit_license_model(empty_df, {"house": ["For use within the company only."]})
    result = collect_sorted_by_id(
        scan_licenses(documents(spark, ["for use within the company only", "x"]), model)
    )
    assert [row["license"] for row in result] == ["house", UNKNOWN]
    assert scan_licenses(empty_df, model).isEmpty()
