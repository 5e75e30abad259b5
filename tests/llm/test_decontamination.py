"""Tests that winnowing finds the same matches as a brute-force n-gram search."""

import random

import pytest

from corpusmill.llm import decontamination
from corpusmill.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    prose,
    collect_kept_rows,
)
from tests.support import make_df, sort_rows, tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(("window", "filter_cells"), [(13, 2**21), (13, 1), (5, 2**21)])
def test_matches_reference_on_small_vocabulary(
    spark, monkeypatch, window, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(window)

    def make_text(count):
        return " ".join(rng.choices(["a", "B,", "é"], [6, 3, 1], k=count))

    items = [(size, make_text(size)) for size in range(6, 45)]
    items += [
        (1, "日本語"),
        (2, "row, TWICE"),
        (3, "id at all"),
        (4, "b é b é"),
        (5, "a " * 30),
    ]
    items += [(50, None), (51, "?"), (None, "two texts"), items[0]]
    rows = [
        *((doc_id, make_text(rng.randrange(200))) for doc_id in range(150)),
        *EDGE_CASE_ROWS,
    ]
    rule = ContaminationRule(window)
    report_df = detect_contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), rule
    )
    assert tuples(report_df.drop("spans")) == sort_rows(
        reference_contamination(rows, items, window)
    )


@pytest.mark.usefixtures("side_by_side")
def test_window_and_threshold_boundaries(spark):
    benchmark_df = make_df(spark, [(7, prose(1, 40))], ITEMS_SCHEMA)
    rows = [
        (1, f"{prose(2, 100)} {prose(1, 13)} {prose(3, 147)}"),
        (2, f"{prose(2, 100)} {prose(1, 13)} {prose(3, 148)}"),
        (3, prose(1, 12)),
        (4, f"{prose(1, 40).upper()} gap {prose(1, 20)}-{prose(1, 15)}"),
    ]
    report = detect_contamination(documents(spark, rows), benchmark_df).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in report} == {
        1: [(100, 113)],
        2: [(100, 113)],
        3: [],
        4: [(0, 40), (41, 76)],
    }
    clean_df = drop_contaminated(
        documents(spark, [*rows, (1, "clean"), (None, rows[3][1])]), benchmark_df
    )
    assert sort_rows(collect_kept_rows(clean_df)) == [(1, "clean"), *rows[1:3]]


@pytest.mark.usefixtures("side_by_side")
def test_empty_tables(spark):
    empty_benchmark_df = make_df(spark, [], ITEMS_SCHEMA)
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), empty_benchmark_df)
    assert sort_rows(collect_kept_rows(clean_df)) == sort_rows(EDGE_CASE_ROWS)
    assert (
        detect_contamination(
            documents(spark, []), make_df(spark, [(1, "item")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
