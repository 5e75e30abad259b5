"""Test report queries on small synthetic tables against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from corpusmill.queries import cleaning, ingest, monitoring, objects, reports
from tests.support import make_arrow_table, at, tuples

VAL_THREAD, TEST_THREAD, TRAIN_THREAD = 0, 1, 2
RESERVED_TOKEN_LINES = b"<pad>\n<unk>\n<bos>\n<eos>\n"


def make_scrape_row(scrape_id, server, second, counter_value, status=200, duration=5):
    return (
        scrape_id,
        server,
        at(second),
        duration,
        status,
        f"server_request_counter {counter_value}\n",
    )


TABLES = {
    "metric_scrapes": [
        make_scrape_row(1, "a", 0, 10),
        *[make_scrape_row(2, "a", 15, 12)] * 2,
        make_scrape_row(3, "a", 30, 99, status=500),
        make_scrape_row(4, "a", 45, 99, duration=10_001),
        make_scrape_row(5, "a", 300, 3),
        make_scrape_row(6, "b", 290, "1e2"),
        make_scrape_row(7, "b", 305, 0, status=None),
    ],
    "http_requests": [
        (request_id, "a", "GET", path, at(second), at(second))
        for request_id, (path, second) in enumerate(
            [("/", 0), ("/", 1), (None, 15), ("/metrics", 16), ("/", 200), ("/", 301)]
        )
    ],
    "uploads": [
        (1, "box", "a/b/c", None, b"12345", at(10)),
        (2, "box", "a/b/c", None, b"123", at(30)),
        (3, "box", "a/d", None, b"", at(10)),
        (4, "box", "top", None, b"1", at(10)),
        (5, "No bucket", "vocab.txt", None, RESERVED_TOKEN_LINES + b"old", at(0)),
        (
            6,
            "No bucket",
            "vocab.txt",
            None,
            RESERVED_TOKEN_LINES + b"two\r\none\nNew",
            at(1),
        ),
        (7, "No bucket", "vocab.txt", None, b"<unk>\n<pad>\n<bos>\n<eos>\none", at(2)),
    ],
    "object_calls": [
        (call_id, call_type, "box", "a/b/c", at(second))
        for call_id, (call_type, second) in enumerate(
            [
                ("exists", 9),
                ("exists", 10),
                ("delete", 20),
                ("download", 20),
                ("download", 30),
            ]
        )
    ],
    "text_pairs": [
        (1, TRAIN_THREAD, "en", "One, two 3", "two " * 50, None),
        (2, VAL_THREAD, "en", "one new", None, None),
        (3, TEST_THREAD, None, "new", "", None),
    ],
    "raw_texts": [
        (1, "s", "en", None, "<p class=x> The well-known 42 </p>", None),
        (2, "s", "en", None, "the", None),
        (3, None, "en", None, None, None),
    ],
    "stop_words": [("The", "en")],
    "pages": [(1, None, "<h1>Title</h1><p hidden>no<p>a &amp; b<script>no")],
}

EXPECTED = {
    monitoring.counter_increase: [
        ("a", at(0), 2, 0, 2.0, 2 / 300),
        ("a", at(300), 1, 1, 3.0, 3 / 300),
        ("b", at(0), 1, 0, 0.0, 0.0),
    ],
    monitoring.counter_fleet_series: [
        (at(0), 1, 10.0),
        *[(at(second), 1, 12.0) for second in range(15, 300, 15)],
        *[(at(second), 2, 103.0) for second in range(300, 600, 15)],
    ],
    monitoring.counter_vs_log: [("a", at(0), 2, 5.0, 3, 1)],
    monitoring.scrape_outages: [
        (3, "a", at(30), at(300), 2, 1),
        (7, "b", at(305), None, 1, 0),
    ],
    objects.objects_exist_as_of: [
        (0, False, None, None),
        (1, True, 1, 5),
        (3, False, None, None),
        (4, True, 2, 3),
    ],
    objects.objects_folder_usage: [
        ("box", "", 3, 4, 3, 1),
        ("box", "a/", 2, 3, 3, 1),
        ("box", "a/b/", 1, 3, 3, 0),
    ],
    reports.vocab_coverage: [
        (split, vocab_size, *counts)
        for split, counts in (("train", (52, 52, 1.0)), ("val", (2, 1, 0.5)))
        for vocab_size in (1000, 2000, 5000, 10000, 20000, 50000)
    ],
    reports.padding_report: [
        (None, "input", 1, 0, 0, 147, 147 / 150),
        (None, "target", 1, 0, 0, 48, 48 / 50),
        ("en", "input", 2, 0, 0, 292, 292 / 300),
        ("en", "target", 2, 1, 2, 48, 48 / 100),
    ],
    reports.cleaning_loss_report: [(None, 1, 0, 0, 0, 0, 1), ("s", 2, 7, 4, 4, 2, 1)],
    cleaning.html_visible_text: [
        ("pages", 1, "Title\na & b"),
        ("raw_texts", 1, "The well-known 42"),
        ("raw_texts", 2, "the"),
        ("raw_texts", 3, None),
    ],
    ingest.tokenize_with_vocab: [
        (1, 6, [2, 5, 4, 3] + [0] * 146, [2] + [4] * 48 + [3], 0),
        (2, 6, [2, 5, 1, 3] + [0] * 146, [2, 3] + [0] * 48, 1),
        (3, 6, [2, 1, 3] + [0] * 147, [2, 3] + [0] * 48, 1),
    ],
}


@pytest.fixture(scope="session")
def hand_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for table_name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(rows, table_name), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, hand_dir, query):
    assert tuples(query(spark, hand_dir)) == EXPECTED[query]
