"""Tests for license detection by diagonal voting: exact matching of names, fuzzy matching of notices."""

import random

import pytest

from corpusmill.llm import license_scan
from corpusmill.llm.license_scan import scan_licenses
from corpusmill.llm.license_templates import (
    COMMON_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    exact_phrase_template,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, plain_words, prose
from tests.support import sort_rows, plan_of


def collect_spans_by_row(report_df) -> list[tuple]:
    return sort_rows(
        (doc_id, word_count, list(map(tuple, spans)))
        for doc_id, word_count, spans in report_df.collect()
    )


@pytest.mark.parametrize("broadcast_chars", [0, 2**21])
def test_finds_every_exact_phrase_match(spark, monkeypatch, broadcast_chars):
    monkeypatch.setattr(license_scan, "BROADCAST_CHARS", broadcast_chars)
    rng = random.Random(1)
    vocabulary = [
        "MIT",
        "License,",
        "(license)",
        "general\n",
        "PUBLIC",
        "apache_",
        "mıt",
        "licenseé",
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(120)))) for n in range(80)
    ]
    rows += [
        (100, "general public mit public license"),
        (101, "mit " * 12),
        rows[5],
        *EDGE_CASE_ROWS,
    ]
    templates = [
        *COMMON_NAME_TEMPLATES,
        exact_phrase_template("public", "one"),
        exact_phrase_template("mit " * 9, "nine"),
    ]

    def find_expected_spans(words):
        return sorted(
            (start, start + len(template_words) - 1, template.name, template.label, 1.0)
            for template in templates
            for template_words in [plain_words(template.text)]
            for start in range(len(words))
            if words[start : start + len(template_words)] == template_words
        )

    expected = [
        (doc_id, len(plain_words(text)), find_expected_spans(plain_words(text)))
        for doc_id, text in rows
    ]
    assert collect_spans_by_row(
        scan_licenses(documents(spark, rows), templates)
    ) == sort_rows(expected)


@pytest.mark.usefixtures("side_by_side")
def test_merges_adjacent_diagonals_into_one_verified_span(spark):
    notice = NOTICE_TEMPLATES[0]
    words = plain_words(notice.text)
    n = len(words)
    # Synthetic, deliberately altered copies of a license notice.
    texts = {
        1: [prose(1, 10), *words, prose(2, 10)],
        2: [*words[:30], "three", "more", "words", *words[30:60], *words[62:]],
        3: words + words,
        4: words[: n // 2],
        5: [*words[n // 2 :], *words[: n // 2]],
        6: [*words[: n // 2], prose(3, 50), *words[n // 2 :]],
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans in collect_spans_by_row(scan_licenses(docs_df))
    }
    name_and_label = notice.name, notice.label
    assert spans_by_doc == {
        1: [(10, 9 + n, *name_and_label, 1.0)],
        2: [(0, n, *name_and_label, (n - 2) / (n + 1))],
        3: [(0, n - 1, *name_and_label, 1.0), (n, 2 * n - 1, *name_and_label, 1.0)],
        4: [],
        5: [],
        6: [],
    }


@pytest.mark.usefixtures("side_by_side")
def test_each_notice_matches_only_its_own_template(spark):
    report_df = scan_licenses(
        documents(spark, list(enumerate(notice.text for notice in NOTICE_TEMPLATES))),
        NOTICE_TEMPLATES,
    )
    assert [
        [span[2] for span in spans] for _, _, spans in collect_spans_by_row(report_df)
    ] == [[notice.name] for notice in NOTICE_TEMPLATES]


def test_handles_empty_table_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = license_scan.materialize

    def materialize_spy(df, purpose):
        plans.append(plan_of(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(license_scan, "materialize", materialize_spy)
    assert scan_licenses(documents(spark, [])).count() == 0
    assert plans and not any("Python" in plan or "MapIn" in plan for plan in plans)
