"""Tests for license detection. The notices in the documents are synthetic test data and grant no license."""

import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from faremill.llm.license_templates import TEMPLATES
from faremill.llm.licenses import (
    MIN_COVERAGE,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)

INDEX = TemplateIndex(TEMPLATES)
MIT_WORDS = TEMPLATES[0][1].split()


def scan_license_matches(text: str) -> list[tuple[str, float, str]]:
    _, matches, _ = INDEX.matches(
        pa.array(["All rights", text, "reserved"]), MIN_COVERAGE
    )
    return [
        (match["license"], match["coverage"], text[match["start"] : match["end"]])
        for match in matches
    ]


def test_each_template_matches_only_its_own_license():
    for name, template in TEMPLATES:
        notice = re.sub(r"[\[\]]", "", template).strip().rstrip(".")
        assert scan_license_matches(
            f"Été 日本 {generate_text(1, 30)}\n{notice}.\n{generate_text(2, 30)}"
        ) == [(name, 1.0, notice)]


def test_detects_edited_license_in_comment_with_partial_coverage():
    edited_words = [
        *MIT_WORDS[:10],
        "or",
        "any",
        "firm",
        *MIT_WORDS[10:30],
        *MIT_WORDS[36:50],
        "given",
        *MIT_WORDS[51:],
    ]
    comment = textwrap.indent(textwrap.fill(" ".join(edited_words).upper(), 50), " * ")
    ((name, coverage, span),) = scan_license_matches(
        f"/*\n{comment}\n */ int main() {{}}"
    )
    assert (name, span) == ("MIT", comment.strip(" *."))
    assert 0.88 < coverage < 0.95


def test_fragments_and_unknown_licenses_do_not_match():
    assert scan_license_matches(" ".join(MIT_WORDS[:40])) == []
    assert (
        scan_license_matches(
            "Released under the Beerware License. Licensed under the Apache License, Version 1.1."
        )
        == []
    )
    assert (
        scan_license_matches(
            "All rights are reserved for the students of MIT, under the license of the school."
        )
        == []
    )


def test_detects_all_consecutive_notices():
    matches = scan_license_matches(
        "All rights reserved. " * 4
        + "Licensed under CC BY-NC 4.0. Released under the MIT License."
    )
    assert [name for name, _, _ in matches] == [
        *["LicenseRef-All-Rights-Reserved"] * 4,
        "CC-BY-NC-4.0",
        "MIT",
    ]


def test_texts_sharing_three_consecutive_terms_share_a_fingerprint():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=200).astype(np.uint64)
    fingerprints = set(winnow(hashes, np.array([0, 200]))[0])
    assert len(fingerprints) < 150
    assert all(
        fingerprints & set(winnow(hashes[start : start + 3], np.array([0, 3]))[0])
        for start in range(198)
    )


def test_wide_band_score_matches_full_local_alignment():
    rng = random.Random(0)
    for _ in range(50):
        template, text = (
            np.array(rng.choices(range(4), k=rng.randint(1, 12))) for _ in range(2)
        )
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for row, column in np.ndindex(len(template), len(text)):
            diagonal_score = scores[row, column] + (
                2 if template[row] == text[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
        score, template_indices, text_indices = align(template, text, offset=0, band=12)
        assert score == scores.max()
        assert (template[template_indices] == text[text_indices]).all()


def test_scans_full_text_of_every_row(spark):
    notice = "This work is licensed under the GNU General Public License, version 3. All rights reserved."
    rows = [*make_edge_case_rows(), (999, f"{generate_text(0, 100_000)} {notice}")]
    expected = (
        (doc_id, ["GPL-3.0", "LicenseRef-All-Rights-Reserved"] if doc_id == 999 else [])
        for doc_id, _ in rows
    )
    assert collect_sorted(
        scan_licenses(create_documents_df(spark, rows)), "doc_id", "licenses"
    ) == sort_rows(expected)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_with_too_few_terms():
    with pytest.raises(ValueError, match="needs 3 terms"):
        TemplateIndex([("Own", "no copying")])
