"""Check that physical query plans retain the optimizations they need to scale."""

import re

import pytest

from corpusmill.operators import ordering
from corpusmill.queries import (
    cleaning,
    matching,
    monitoring,
    reports,
    sampling,
    tagging,
    tokens,
)
from tests.support import plan_of


def named(query):
    return getattr(query, "__name__", "")


@pytest.mark.parametrize(
    "query",
    [
        cleaning.strip_html,
        cleaning.strip_html_repeated,
        cleaning.remove_stopwords,
        cleaning.normalize_words,
        matching.is_subsequence,
        tagging.pos_filter,
        sampling.train_val_test_split,
        tokens.tokenize,
        tokens.detokenize,
    ],
    ids=named,
)
def test_plan_tokenizes_at_most_once_without_shuffles_joins_or_python_udfs(
    spark, awkward_dir, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") <= 1


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (sampling.train_val_test_split, {"text_id"}),
        (sampling.split_stratified, {"text_id", "class_label"}),
        (sampling.split_by_thread, {"pair_id", "thread_id"}),
        (monitoring.request_count_series, {"request_id", "url_path", "requested_at"}),
    ],
    ids=named,
)
def test_scans_prune_unused_columns(spark, awkward_dir, query, needed):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(query(spark, awkward_dir))
    )
    assert {
        column for scan in scans for column in re.findall(r"(\w+)#", scan)
    } == needed


def test_failed_scrape_filter_is_pushed_down_to_scan(spark, awkward_dir, monkeypatch):
    # Skip materializing the intermediate table so the plan includes the scan of the scrapes.
    monkeypatch.setattr(ordering, "materialize", lambda rows, purpose: rows)
    plan = plan_of(monitoring.counter_increase(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^\]]*http_status,200", plan)


def test_top_words_by_lang_applies_partial_group_limit_before_shuffle(
    spark, awkward_dir
):
    plan = plan_of(reports.frequent_words_by_lang(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
