"""Tests for exact deduplication, covering both heavy-hitter and regular digests."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, collect_kept_rows
from tests.support import sort_rows, plan_of, tuples

ROWS = [
    *((n, "hot") for n in range(100)),
    *((100 + n, f"text {n % 70}") for n in range(200)),
    (300, "Hot"),
    (301, "hot "),
    *EDGE_CASE_ROWS,
]


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize("counters", [1, 5, None])
def test_duplicate_groups_do_not_depend_on_number_of_counters(spark, counters):
    docs_df = documents(spark, ROWS)
    expected = list(reference_exact_dedup(ROWS))
    assert tuples(find_exact_duplicates(docs_df, counters)) == sort_rows(expected)
    expected_kept_rows = {row for row, result in zip(ROWS, expected) if result[3]}
    assert sort_rows(
        collect_kept_rows(drop_exact_duplicates(docs_df, counters))
    ) == sort_rows(expected_kept_rows)


@pytest.mark.usefixtures("side_by_side")
def test_finds_heavy_hitter_with_exact_count(spark):
    digests_df = documents(spark, ROWS[:300]).withColumn(
        "digest", F.encode("text", "utf-8")
    )
    heavy_hitters = tuples(find_heavy_hitters(digests_df, counters=3))
    assert (b"hot", 99, 100) in heavy_hitters and len(heavy_hitters) <= 3


@pytest.mark.usefixtures("side_by_side")
def test_drops_heavy_hitter_duplicates_before_shuffle(spark):
    plan = plan_of(drop_exact_duplicates(documents(spark, ROWS)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 5))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    summary = misra_gries(batches, counters)
    exact_counts = Counter(sum(batches, []))
    assert len(summary) <= counters
    max_error = exact_counts.total() / (counters + 1)
    assert all(0 <= n - summary[item] <= max_error for item, n in exact_counts.items())


@pytest.mark.usefixtures("side_by_side")
def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert collect_kept_rows(drop_exact_duplicates(documents(spark, []))) == []
