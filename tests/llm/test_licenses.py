"""Tests that license notices are detected at any offset and that only verified containment matches are reported."""

from __future__ import annotations

import random

import pytest

from tests.comparing import collect_rows
from tests.llm import plain
from twinsift.llm import licenses
from twinsift.llm.license_texts import TEMPLATES, LicenseTemplate
from twinsift.llm.licenses import TEMPLATE_SCHEMA, ScanSettings, scan_licenses
from twinsift.llm.queries import document_licenses


def test_lsh_banding_meets_miss_rate_for_every_passage_size():
    settings = ScanSettings()
    for size in range(1, settings.stride + 1):
        rows, bands = settings.banding(size)
        assert (
            1 - settings.least_similarity(size) ** rows
        ) ** bands <= settings.miss_rate


def test_detects_all_templates_at_every_offset_and_handles_edge_cases(spark):
    rng = random.Random(7)
    cases = [
        (
            f"{plain.random_text(rng, offset)} {template.text.upper()}\n{plain.random_text(rng, 3 * offset)}",
            [template.license],
        )
        for template in TEMPLATES
        for offset in range(9)
    ]
    mit_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    split_text = f" {plain.random_text(rng, 300)} ".join(
        [mit_text[:200], mit_text[200:]]
    )
    cases += [
        (mit_text.replace("any person", "anybody").replace("merge", "blend"), ["MIT"]),
        (mit_text[:200], []),
        (split_text, []),
        (
            f"{plain.random_text(rng, 50_000)} All rights reserved. CC BY-SA 4.0",
            ["All-Rights-Reserved", "CC-BY-SA-4.0"],
        ),
        ("all rights reserved " * 500, ["All-Rights-Reserved"]),
        *((text, []) for text in (None, "", "rights", "reserved all rights")),
    ]
    rows = [(doc_id, *case) for case in cases for doc_id in (1, None)] + [
        (1, *cases[0])
    ]
    docs = plain.add_conflicting_columns(
        plain.table(spark, rows, f"{plain.DOCUMENTS_SCHEMA}, stated array<string>"),
        "licenses",
        "words",
    )
    actual = collect_rows(scan_licenses(docs).select("licenses", "stated"))
    assert (
        len(actual) == len(rows)
        and [pair for pair in actual if pair[0] != pair[1]] == []
    )


def test_license_suppressed_at_one_position_is_reported_at_another(spark):
    rng = random.Random(8)
    texts = {template.license: template.text for template in TEMPLATES}
    bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    orders = [
        [bsd3, bsd2],
        [bsd2, bsd3],
        [bsd3, bsd2, bsd3],
        [bsd3, bsd3],
        [bsd2, bsd2],
    ]
    # Synthetic NOTICE files: license texts separated by random words.
    rows = [
        (doc_id, f" {plain.random_text(rng, 300)} ".join(map(texts.get, order)))
        for doc_id, order in enumerate(orders)
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(plain.table(spark, rows)).collect()
    }
    assert [actual[doc_id].licenses for doc_id, _ in rows] == [
        sorted(set(order)) for order in orders
    ]
    assert [match.near_word > 300 for match in actual[0].matches] == [True, False]


def test_reports_both_adjacent_notices_from_same_family(spark):
    rng = random.Random(9)
    rows = [
        (
            1,
            f"{first.text} {plain.random_text(rng, gap)} {second.text}",
            sorted({first.license, second.license}),
        )
        for first in TEMPLATES
        for second in TEMPLATES
        for gap in (0, 20)
        if first.family == second.family
    ]
    docs = plain.table(spark, rows, f"{plain.DOCUMENTS_SCHEMA}, stated array<string>")
    assert (
        collect_rows(
            scan_licenses(docs)
            .filter("licenses != stated")
            .select("licenses", "stated")
        )
        == []
    )


def test_suppresses_short_notice_nested_in_longer_one_at_every_offset(spark):
    # Synthetic licenses where one text is a suffix of the other.
    templates = [
        LicenseTemplate("short", "one", "for private use"),
        LicenseTemplate("long", "one", "not ever free for private use"),
    ]
    rows = [
        (offset, f"{'word ' * offset}{templates[1].text}{' more' * 20}")
        for offset in range(17)
    ]
    assert (
        collect_rows(
            scan_licenses(plain.table(spark, rows), templates).filter(
                "licenses != array('long')"
            )
        )
        == []
    )


def test_does_not_report_mismatched_version(spark):
    header = max(
        (template.text for template in TEMPLATES if template.license == "GPL-3.0"),
        key=len,
    )
    # Synthetic notices, mostly for versions that have no template.
    cases = {
        "GNU Affero General Public License, version 1": [],
        "GNU Lesser General Public License, version 2.5": [],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.1": [],
        header.replace("version 3", "version 1"): [],
        header.replace("version 3", "version 2").replace("later", "newer"): ["GPL-2.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
    }
    assert (
        dict(
            collect_rows(
                scan_licenses(plain.table(spark, enumerate(cases))).select(
                    "text", "licenses"
                )
            )
        )
        == cases
    )


@pytest.mark.parametrize("task_size", [20, 500_000])
def test_recall_near_threshold_with_shuffle_and_broadcast_joins(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    rng, rows, expected = random.Random(10), [], {}
    # Synthetic licenses made of random words.
    templates = [
        LicenseTemplate(str(n_words), str(n_words), plain.random_text(rng, n_words))
        for n_words in (7, 18, 35, 70, 150)
    ]
    for doc_id, template in enumerate(templates * 80):
        words = template.text.split()
        for _ in range(len(words) // 14 + rng.randrange(2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["x"] * rng.randrange(3)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        plain.random_text(rng, rng.randrange(40)),
                        *words,
                        plain.random_text(rng, 20),
                    ]
                ),
            )
        )
        if (containment := plain.containment(rows[-1][1], template.text)) >= 0.8:
            expected[doc_id] = [(template.license, containment)]
    scanned = scan_licenses(
        plain.table(spark, rows), plain.table(spark, templates, TEMPLATE_SCHEMA)
    ).collect()
    actual = {
        row.doc_id: [match[:2] for match in row.matches]
        for row in scanned
        if row.matches
    }
    borderline_ids = [
        doc_id for doc_id, ((_, containment),) in expected.items() if containment < 0.85
    ]
    assert actual.items() <= expected.items() and len(borderline_ids) > 100
    assert sum(doc_id in actual for doc_id in borderline_ids) >= 0.99 * len(
        borderline_ids
    )


def test_verification_cost_is_linear_in_match_length(spark, monkeypatch):
    rng = random.Random(11)
    row_counts = []
    original_verify = licenses._verify

    def verify_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(licenses, "_verify", verify_spy)
    template = LicenseTemplate("long", "long", plain.random_text(rng, 4_000))
    docs = plain.table(spark, [(1, f"{plain.random_text(rng, 50)} {template.text}")])
    assert scan_licenses(docs, [template]).first().matches == [
        ("long", 1.0, 50)
    ] and row_counts == [3_998]


def test_no_documents_or_no_usable_templates(spark):
    assert collect_rows(scan_licenses(plain.table(spark, []))) == []
    templates = [
        LicenseTemplate("tiny", "tiny", "two words"),
        LicenseTemplate("none", "none", None),
    ]
    assert collect_rows(
        scan_licenses(plain.table(spark, [(1, "two words")]), templates)
    ) == [(1, "two words", [], [])]


def test_sample_corpus(spark, data_root):
    texts = dict(
        plain.read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    actual = dict(
        collect_rows(
            document_licenses(spark, str(data_root / "sf0.01")).select(
                "doc_id", "licenses"
            )
        )
    )
    expected = {
        doc_id: {template.license for template in TEMPLATES if template.text in text}
        for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and {doc_id: set(names) for doc_id, names in actual.items()} == expected
    )
