import random
import re
from pathlib import Path

import numpy as np
import pytest

from alertctl.llm import licenses
from alertctl.llm.license_templates import (
    PERMISSIVE,
    LicenseTemplate,
    load_catalogue,
    read_templates,
)
from alertctl.llm.licenses import LicenseScanner, align, scan_licenses
from alertctl.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

TEMPLATES = load_catalogue()
LICENSE_TEXT_PATHS = sorted(
    Path(licenses.__file__).with_name("license_texts").glob("*/*.txt")
)
NOTICES = {
    "MIT": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "All-Rights-Reserved": "All rights reserved",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, 0.8)


def normalize_text(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_align_anchors_on_unique_words_and_matches_repeated_words_in_gaps():
    assert align("the cat saw the big dog".split(), "the cat and the dog".split()) == [
        (0, 0),
        (1, 1),
        (3, 3),
        (5, 4),
    ]


def test_align_keeps_longest_increasing_subsequence_of_anchors():
    assert align(list("deabc"), list("abcde")) == [(2, 0), (3, 1), (4, 2)]


def test_align_returns_common_subsequence_and_fully_matches_identical_input():
    rng = random.Random(0)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randrange(25)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(
            text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
        )
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(align(text, text)) == len(text)


def test_each_template_matches_only_its_own_license(scanner):
    notices = [re.sub(r"^\W+|[\[\]]|\W+$", "", template.text) for template in TEMPLATES]
    texts = [
        f"{generate_text(1, 40)} the {notice.upper()} of {generate_text(2, 40)}"
        for notice in notices
    ]
    for template, notice, text, matches in zip(
        TEMPLATES, notices, texts, scanner.scan(texts)
    ):
        assert [
            (match.license, match.coverage, text[match.start : match.end])
            for match in matches
        ] == [(template.license, 1.0, notice.upper())]


def test_edited_passage_matches_with_partial_coverage(scanner):
    grant = next(
        template.text
        for template in TEMPLATES
        if "hereby granted, free" in template.text
    )
    edited = (
        grant.replace("free of charge", "at no cost")
        .replace("merge, ", "")
        .replace("\n", "\n * ")
    )
    [[match]] = scanner.scan([edited])
    word_count = len(normalize_text(grant).split())
    assert (match.license, match.coverage) == ("MIT", (word_count - 4) / word_count)


@pytest.mark.parametrize("file", LICENSE_TEXT_PATHS, ids=lambda file: file.stem)
def test_full_license_text_does_not_match_referenced_or_similar_licenses(scanner, file):
    [matches] = scanner.scan([file.read_text(encoding="utf-8").replace("\n", "\n# ")])
    assert {match.license for match in matches} == {file.stem} and matches[
        0
    ].coverage == 1


def compute_lcs_length(text: list[str], template: list[str]) -> int:
    row = np.zeros(len(template) + 1, int)
    words = np.array(template)
    for word in text:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (words == word)))
    return row[-1]


@pytest.mark.parametrize("name", ["Apache-2.0", "CC0-1.0", "LGPL-2.0", "GFDL-1.3"])
def test_edited_license_coverage_is_close_to_optimal(scanner, name):
    words = max(
        (
            normalize_text(template.text).split()
            for template in TEMPLATES
            if template.license == name
        ),
        key=len,
    )
    rng = random.Random(2)
    edits = (
        rng.choices([[word], [], [rng.choice(words)], [word, "ka"]], [86, 5, 5, 4])[0]
        for word in words
    )
    edited = [word for edit in edits for word in edit]
    [[match]] = scanner.scan(
        [f"{generate_text(1, 4000)} {' '.join(edited)} {generate_text(2, 4000)}"]
    )
    optimal_coverage = compute_lcs_length(edited, words) / len(words)
    assert (
        match.license == name
        and optimal_coverage - 0.01 <= match.coverage <= optimal_coverage
    )


def test_detects_common_notice_variants(spark):
    conditions = next(
        template.text for template in TEMPLATES if "[endorse]" in template.text
    )
    expected = {
        f"Copyright (c) Somebody. All rights reserved. {conditions}": (
            "BSD-3-Clause",
            "permissive",
        ),
        "All rights reserved. Licensed under the MIT License.": ("MIT", "permissive"),
        "Copyright Somebody. All rights reserved.": (
            "All-Rights-Reserved",
            "restricted",
        ),
        "under a Creative Commons Attribution-NonCommercial 4.0 International License": (
            "CC-BY-NC-4.0",
            "restricted",
        ),
        "Creative Commons Attribution Non-Commercial Share Alike 3.0": (
            "CC-BY-NC-SA-3.0",
            "restricted",
        ),
        "available under the Creative Commons Attribution-ShareAlike License": (
            "CC-BY-SA",
            "copyleft",
        ),
        "License: CC BY-NC 4.0": ("CC-BY-NC-4.0", "restricted"),
        "// SPDX-License-Identifier: GPL-3.0-or-later": ("GPL-3.0", "copyleft"),
        "Please cc me by Monday.": (None, None),
    }
    scanned_df = scan_licenses(documents(spark, list(expected)))
    assert {
        row.text: (row.license, row.terms) for row in scanned_df.collect()
    } == expected


def test_reads_full_license_templates_from_directory(tmp_path):
    (tmp_path / "public_domain").mkdir()
    # Gift-1.0 is a fictional license used only in this test.
    (tmp_path / "public_domain" / "Gift-1.0.txt").write_text(
        f"[Your name] {generate_text(1, 300)}"
    )
    [[match]] = LicenseScanner(read_templates(tmp_path), 0.8).scan(
        [generate_text(1, 300)]
    )
    assert match[:3] == ("Gift-1.0", "public domain", 300 / 302)


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License",
        "Licensed under the Apache License, Version 1.0",
        f"Released under {generate_text(1, 20)} the MIT License",
        "reserved rights all",
    ],
)
def test_near_misses_are_not_reported(scanner, text):
    assert scanner.scan([text]) == [[]]


def test_long_template_is_aligned_once_per_occurrence(monkeypatch):
    license_text, calls = generate_text(1, 5000), []
    monkeypatch.setattr(
        licenses, "align", lambda *args: calls.append(args) or align(*args)
    )
    text = f"{generate_text(2, 3000)} {license_text} {license_text} {generate_text(3, 3000)}"
    [matches] = LicenseScanner(
        [LicenseTemplate("made-up", PERMISSIVE, license_text)], 0.95
    ).scan([text])
    assert [match.coverage for match in matches] == [1, 1] and len(calls) == 2


def test_matches_do_not_cross_document_boundaries(scanner):
    assert scanner.scan(["All rights", "reserved"]) == [[], []]


def test_word_count_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    template = "a b c a d e".split()
    texts = [rng.choices("aabcdex", k=30) for _ in range(400)]
    actual = LicenseScanner(
        [LicenseTemplate("made-up", PERMISSIVE, " ".join(template))], 0.8
    ).scan(list(map(" ".join, texts)))
    expected = [
        any(
            len(align(text[start : start + 9], template)) >= 5
            for start in range(30)
            if text[start] != "x"
        )
        for text in texts
    ]
    assert list(map(bool, actual)) == expected and 0 < sum(expected) < len(texts)


def test_corpus_scan_matches_substring_search(spark, small_data):
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_parquet_rows(small_data, "documents")
    }
    rows = collect_sorted(document_licenses(spark, small_data))
    assert [row.doc_id for row in rows] == sorted(texts)
    exact_matches = {
        (row.doc_id, match.license)
        for row in rows
        for match in row.matches
        if match.coverage == 1
    }
    assert exact_matches and exact_matches == {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name in NOTICES
        if normalize_text(NOTICES[name]) in text
    }


def test_scan_handles_edge_cases_and_selects_strictest_license(any_spark):
    repeated_notices = f"{NOTICES['MIT']}. {NOTICES['MIT']}. {NOTICES['Apache-2.0']}"
    long_text = (
        f"{NOTICES['MIT']} {generate_text(1, 100_000)} {NOTICES['CC-BY-NC-4.0']}"
    )
    docs = with_conflicting_columns(
        documents(
            any_spark, [*EDGE_CASE_TEXTS, repeated_notices, repeated_notices, long_text]
        ),
        "license",
        "matches",
    )
    rows = [
        (row.license, row.terms, row.coverage, len(row.matches))
        for row in collect_sorted(scan_licenses(docs))
    ]
    assert rows == [
        *[(None, None, None, 0)] * len(EDGE_CASE_TEXTS),
        *[("MIT", "permissive", 1.0, 3)] * 2,
        ("CC-BY-NC-4.0", "restricted", 1.0, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
