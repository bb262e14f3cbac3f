"""Test that license scans detect exact and modified notices and agree with unbanded Smith-Waterman alignment."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import plans
from skyledger.llm.license_texts import TEMPLATES
from skyledger.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    WINNOW_WINDOW_SIZE,
    LicenseIndex,
    scan_licenses,
    winnow,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, collect_dicts


def reference_alignment_matches(template_words, text_words):
    """Count matching words in the best local alignment, without banding or an index."""
    best, prev_row = (0, 0), [(0, 0)] * (len(text_words) + 1)
    for template_word in template_words:
        row = [(0, 0)]
        for j, text_word in enumerate(text_words):
            diagonal = prev_row[j][0] + (
                MATCH if template_word == text_word else MISMATCH
            ), prev_row[j][1] + (template_word == text_word)
            cell = max(
                diagonal,
                *(
                    (score + GAP, matches)
                    for score, matches in (prev_row[j + 1], row[j])
                ),
            )
            row.append(cell if cell[0] > 0 else (0, 0))
        best, prev_row = max(best, *row), row
    return best[1]


def test_winnow_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(1 << 60, size=1000))
    assert (
        np.diff([-1, *positions, 1000]).max() <= WINNOW_WINDOW_SIZE
        and len(positions) < 450
    )


def test_coverage_of_edited_texts_matches_reference_alignment():
    rng = random.Random(2)
    template = random_text("template", 80).split()
    texts = []
    for seed in range(60):
        edited_words = list(template)
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(edited_words))
            edited_words[pos : pos + rng.randrange(3)] = ["noise"] * rng.randrange(3)
        texts.append(
            " ".join(
                [
                    random_text(seed, rng.randrange(5)),
                    *edited_words,
                    random_text(-seed, rng.randrange(5)),
                ]
            )
        )
    results = LicenseIndex(
        [("test", " ".join(template))], band=16, min_coverage=0.3
    ).scan(pa.array(texts))
    for text, (match,) in zip(texts, results):
        assert match["coverage"] == pytest.approx(
            reference_alignment_matches(template, text.split()) / 80
        )


def test_scan_distinguishes_similar_licenses_and_reports_spans(spark):
    texts = [
        f"é👩 {random_text(doc_id, 20)}\n{text.upper()}\nand so on"
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    repeated_notice = (
        f"All rights reserved. {random_text('long', 90_000)} all RIGHTS, reserved"
    )
    rows = with_edge_case_rows(
        [
            *texts,
            repeated_notice,
            "Released under the Zlib License.",
            "All rights",
            "reserved",
        ]
    )
    results = collect_dicts(scan_licenses(make_documents_df(spark, rows)))
    assert Counter(row["doc_id"] for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    matches = {row["doc_id"]: row["matches"] for row in results if row["matches"]}
    spans = [(match["start"], match["end"]) for match in matches.pop(len(texts))]
    assert spans == [(0, 19), (len(repeated_notice) - 20, len(repeated_notice))]
    assert set(matches) == set(range(len(texts)))
    for doc_id, (name, text) in enumerate(TEMPLATES):
        (match,) = matches[doc_id]
        assert (match["license"], match["coverage"]) == (name, 1)
        assert texts[doc_id][match["start"] : match["end"]] == text.upper().rstrip("./")


# Synthetic notices, paraphrased for this test.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This article is licensed under a Creative Commons Attribution 4.0 International License",
            ["CC-BY-4.0"],
        ),
        ("Distributed under the MIT License", ["MIT"]),
        ("Released under an MIT License", ["MIT"]),
        ("Available under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
        (
            "This code is licensed under the GNU Lesser General Public License, version 3",
            ["LGPL-3.0"],
        ),
        ("Distributed under the Zlib License", []),
        ("Released under the MIT dome", []),
        ("Licensed under the Apache License, Version 1.0", []),
        ("This work is licensed under a Creative Commons Attribution 2.0 License", []),
        ("Which MIT license?", []),
        ("Some rights reserved", []),
    ],
)
def test_short_notice_allows_paraphrasing_but_requires_license_name(text, expected):
    (matches,) = LicenseIndex(TEMPLATES, band=16, min_coverage=0.7).scan(
        pa.array([text])
    )
    assert [match["license"] for match in matches] == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_detects_notices_in_sample_documents(spark):
    results = collect_by_id(plans.license_matches(spark, data_dir("sf0.01")))
    rows = load_sample_rows("documents")
    exact_matches = [
        (row["doc_id"], name)
        for row in rows
        for name, text in TEMPLATES
        if text in row["text"]
    ]
    assert exact_matches and all(
        name in results[doc_id]["licenses"] for doc_id, name in exact_matches
    )
