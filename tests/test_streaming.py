"""Tests that streaming jobs match batch results despite out-of-order data and crashes."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corpusmill import schemas
from corpusmill.queries import monitoring_sql, streams_sql
from corpusmill.queries.inputs import fit_and_reload_cleaner, fit_and_reload_tokenizer
from corpusmill.sources.stored_table import StoredTable
from corpusmill.streaming import counters, inventory, loads, requests, texts
from corpusmill.streaming.runner import StreamOutput
from tests.support import make_arrow_table, assert_matches_sql, at, stop_at, tuples

JOB_CASES = [
    (requests.keep_totals, ["http_requests"], streams_sql.REQUEST_TOTALS),
    (requests.keep_rates, ["http_requests"], streams_sql.REQUEST_RATES),
    (requests.keep_windows, ["http_requests"], streams_sql.REQUEST_WINDOWS),
    (counters.keep_counter_totals, ["metric_scrapes"], streams_sql.COUNTER_TOTALS),
    (loads.keep_samples, ["metric_scrapes"], monitoring_sql.SAMPLES),
    (inventory.keep_inventory, ["uploads", "object_calls"], streams_sql.LIVE_OBJECTS),
    (texts.keep_word_counts, ["text_updates"], streams_sql.UPDATE_WORD_COUNTS),
]


def append_and_open_stream(spark, base_dir, table_name, arrow_table):
    """Add a Parquet file to a table's input directory and read that directory as a stream."""
    input_dir = Path(base_dir, "inbox", table_name)
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return spark.readStream.schema(schemas.TABLES[table_name]).parquet(str(input_dir))


def run_with_crash_recovery(spark, data_dir, base_dir, job, table_names):
    """Run a streaming job through a crash and restart, and return its result.

    The shuffled tables are delivered in two halves, so duplicates and older rows arrive late.
    The crash is injected at the worst point: after the second half's result is committed, but
    before the job checkpoints its progress.
    """
    output = StreamOutput(spark, base_dir)
    tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in table_names
    }
    halves = {name: (t[: len(t) // 2], t[len(t) // 2 :]) for name, t in tables.items()}
    streams = [
        append_and_open_stream(spark, base_dir, name, first)
        for name, (first, _) in halves.items()
    ]
    result_table = job(*streams, output)
    output.wait()
    streams = [
        append_and_open_stream(spark, base_dir, name, second)
        for name, (_, second) in halves.items()
    ]
    with stop_at(StoredTable, "_commit", folder=result_table.folder, afterwards=True):
        job(*streams, output)
        with pytest.raises(StreamingQueryException, match="Stop"):
            output.wait()
    job(*streams, output)
    output.wait()
    return result_table.read()


@pytest.mark.parametrize(
    ("job", "tables", "statement"), JOB_CASES, ids=[j.__name__ for j, _, _ in JOB_CASES]
)
def test_job_matches_batch_result_after_crash(
    spark, awkward_dir, folder, job, tables, statement
):
    result_df = run_with_crash_recovery(spark, awkward_dir, folder, job, tables)
    assert_matches_sql(result_df, statement, awkward_dir)


def test_clean_updates_matches_batch_result_after_crash(spark, awkward_dir, folder):
    job = partial(
        texts.clean_updates, cleaner=fit_and_reload_cleaner(spark, awkward_dir)
    )
    result_df = run_with_crash_recovery(
        spark, awkward_dir, folder, job, ["text_updates"]
    )
    cleaned_df = result_df.select("update_id", "text_id", "clean_text", "label_id")
    assert_matches_sql(cleaned_df, streams_sql.CLEANED_UPDATES, awkward_dir)


def test_encode_updates_matches_batch_result_after_crash(spark, awkward_dir, folder):
    job = partial(
        texts.encode_updates, tokenizer=fit_and_reload_tokenizer(spark, awkward_dir)
    )
    result_df = run_with_crash_recovery(
        spark, awkward_dir, folder, job, ["text_updates"]
    )
    assert_matches_sql(result_df, streams_sql.ENCODED_UPDATES, awkward_dir)


def make_request_log(*rows):
    records = [
        (request_id, "a", "GET", "/", event_time and at(event_time), at(log_time))
        for request_id, event_time, log_time in rows
    ]
    return make_arrow_table(records, "http_requests")


def test_late_and_null_timestamp_requests_are_recorded_once(spark, folder):
    output = StreamOutput(spark, folder)
    for _ in range(2):
        request_log = make_request_log((1, 1, 31), (2, 1, 31.001), (3, None, 5))
        requests.keep_windows(
            append_and_open_stream(spark, folder, "http_requests", request_log), output
        )
        output.wait()
    assert tuples(output.table("stragglers").read().select("request_id")) == [
        (2,),
        (3,),
    ]
    assert tuples(output.table("request_windows").read()) == [("a", at(15), 1, 1)]


def test_running_job_deduplicates_very_late_rows_and_prunes_day_partitions(
    spark, folder
):
    output = StreamOutput(spark, folder, every="0 seconds")
    month_seconds = 30 * 86_400
    request_stream = append_and_open_stream(
        spark,
        folder,
        "http_requests",
        make_request_log((1, 1, 1), (2, 1, month_seconds)),
    )
    totals_table = requests.keep_totals(request_stream, output)
    try:
        (query,) = output.queries
        query.processAllAvailable()
        assert tuples(totals_table.read()) == [("a", 2)]
        pruned_partition = max(Path(folder, "seen", "request_totals").glob("day_no=*"))
        (pruned_partition / "trap.parquet").write_bytes(
            b"Reading this would fail the job."
        )
        append_and_open_stream(
            spark,
            folder,
            "http_requests",
            make_request_log((1, 1, 1), (3, 1, 2), (4, 1, -month_seconds)),
        )
        query.processAllAvailable()
        assert tuples(totals_table.read()) == [("a", 4)]
        assert query.lastProgress.stateOperators == []
    finally:
        output.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
