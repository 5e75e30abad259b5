"""Test point-in-time URL filtering of captures. All sites, credentials and lists are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from corpusmill.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.support import at, make_df, sort_rows, tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://Bad.example./a//b/?q", "block", at(0), None),
        ("spam", "bad.example/a/b", "remove", at(10), None),
        ("spam", "bad.example/a/b", "block", at(20), at(25)),
        ("spam", "bad.example/a/b", "block", at(20), at(28)),
        ("spam", "bad.example/a/b", "allow", at(20), None),
        ("spam", "bad.example/a/b", "allow", at(40), None),
        ("spam", "bad.example/a/b", "allow", at(40), None),
        (None, "bad.example", "block", at(5), None),
        ("spam", "stale.example", "block", at(5), at(5)),
        ("spam", None, "block", at(0), None),
        ("spam", "/no/host", "block", at(0), None),
        ("spam", "odd.example", None, at(0), None),
        ("spam", "odd.example", "block", None, None),
    ]
    assert tuples(
        build_validity_intervals(make_df(spark, entries, ENTRIES_SCHEMA))
    ) == [
        (None, "bad.example", "block", at(5), None),
        ("spam", "bad.example/a/b", "allow", at(40), None),
        ("spam", "bad.example/a/b", "block", at(0), at(10)),
        ("spam", "bad.example/a/b", "block", at(20), at(28)),
    ]


def test_handles_url_variants_and_interval_boundaries(spark):
    entries = [
        ("l", "bad.example", "block", at(0), at(9)),
        ("l", "bad.example/ok", "allow", at(0), None),
    ]
    cases = [
        ("https://user:pw@WWW.Bad.Example.:8080/x?y#z", at(0), "block"),
        ("bad.example", at(8.999), "block"),
        ("http://bad.example/", at(9), "unlisted"),
        ("http://bad.example/", at(-0.001), "unlisted"),
        ("http://bad.example/ok/deeper", at(1), "allow"),
        ("http://bad.example/okay", at(1), "block"),
        ("http://notbad.example/", at(1), "unlisted"),
        ("http://bad.example@good.example/bad.example", at(1), "unlisted"),
        ("http://" + "a." * 5_000 + "bad.example" + "/b" * 5_000, at(1), "block"),
        ("http://[::1]:80/", at(1), "unlisted"),
        ("http:///path", at(1), "invalid"),
        ("a@" * 200_000 + "b c", at(1), "invalid"),
        ("not a url", at(1), "invalid"),
        ("", at(1), "invalid"),
        (None, at(1), "invalid"),
        ("bad.example", None, "invalid"),
    ]
    captures_df = make_df(
        spark,
        [(None, url, fetched_at) for url, fetched_at, _ in cases * 2],
        CAPTURES_SCHEMA,
    )
    captures_df = captures_df.withColumns(
        dict.fromkeys(("verdict", "pattern", "at", "entry"), F.lit(0))
    )
    classified_df = classify_captures(
        captures_df, make_df(spark, entries, ENTRIES_SCHEMA)
    )
    assert tuples(classified_df.select("url", "fetched_at", "verdict")) == sort_rows(
        cases * 2
    )
    assert {"page_id", "at", "entry"} < set(classified_df.columns)


def test_matches_reference_with_frequent_updates_and_skewed_host(spark):
    rng = random.Random(3)
    hosts = ["example", "a.example", "b.a.example", "c.example"]
    paths = ["", "/p", "/p/q"]
    entries = []
    for _ in range(300):
        start, pattern = rng.randrange(100), rng.choice(hosts) + rng.choice(paths)
        expiry = rng.choice([None, at(start + rng.randrange(6))])
        entries.append(
            (rng.choice("xy"), pattern, rng.choice(ACTIONS), at(start), expiry)
        )
    captures = [
        (
            n,
            rng.choice([hosts[2], *hosts]) + rng.choice(paths),
            at(rng.randrange(-5, 110)),
        )
        for n in range(600)
    ]

    def reference_classify(url, fetched_at):
        latest_actions = {}
        sorted_entries = sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or at(999))
        )
        for list_name, pattern, action, listed_at, expires_at in sorted_entries:
            if listed_at <= fetched_at and f".{pattern}/" in f".{url}/":
                latest_actions[list_name, pattern] = (
                    "remove" if expires_at and expires_at <= fetched_at else action
                )
        active_entries = [
            (pattern.count("."), pattern.count("/"), action, list_name, pattern)
            for (list_name, pattern), action in latest_actions.items()
            if action != "remove"
        ]
        return (
            len(active_entries),
            *max(active_entries, default=(0, 0, "unlisted", None, None))[2:],
        )

    classified_df = classify_captures(
        make_df(spark, captures, CAPTURES_SCHEMA),
        make_df(spark, entries, ENTRIES_SCHEMA),
    )
    assert tuples(
        classified_df.select("page_id", "n_active", "verdict", "list_name", "pattern")
    ) == [
        (page_id, *reference_classify(url, fetched_at))
        for page_id, url, fetched_at in captures
    ]


def test_handles_empty_input(spark):
    empty_entries_df = make_df(spark, [], ENTRIES_SCHEMA)
    classified_df = classify_captures(
        make_df(spark, [(1, "a.example", at(0))], CAPTURES_SCHEMA), empty_entries_df
    )
    assert tuples(classified_df.select("verdict", "n_active")) == [("unlisted", 0)]
    assert (
        classify_captures(make_df(spark, [], CAPTURES_SCHEMA), empty_entries_df).count()
        == 0
    )
