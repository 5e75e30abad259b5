"""Streaming metrics from the request log that handle late and duplicate rows correctly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.requests import SAMPLE_INTERVAL_SECONDS, is_counted_request
from corpusmill.operators.running_totals import AggregateTable
from corpusmill.sources.stored_table import StoredTable
from corpusmill.streaming.runner import (
    StreamOutput,
    make_totals_writer,
    make_append_writer,
)

LATE_THRESHOLD_SECONDS = 30
RATE_WINDOW_SECONDS = 300
RATE_SLIDE_SECONDS = 60

_DEDUP_COLUMNS = ("request_id", "logged_at")


def keep_totals(log: DataFrame, output: StreamOutput) -> StoredTable:
    """Maintain ``n_requests`` per server in the ``request_totals`` table."""

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy("server_name").agg(
            F.count_if("counts").alias("n_requests")
        )

    totals = AggregateTable(
        output.table("request_totals"), ["server_name"], {"n_requests": F.sum}
    )
    flagged_df = log.select(
        *_DEDUP_COLUMNS, "server_name", is_counted_request().alias("counts")
    )
    output.start_without_copies(
        "request_totals",
        flagged_df,
        *_DEDUP_COLUMNS,
        make_totals_writer(totals, aggregate),
    )
    return totals.table


def keep_rates(log: DataFrame, output: StreamOutput) -> StoredTable:
    """Maintain per-server rates in ``request_rates``, over 5-minute windows sliding by 1 minute."""
    window = F.window(
        "requested_at",
        f"{RATE_WINDOW_SECONDS} seconds",
        f"{RATE_SLIDE_SECONDS} seconds",
    )

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy(
            "server_name", window["start"].alias("window_start")
        ).agg(
            F.count("*").alias("n_requests"),
            (F.count("*") / RATE_WINDOW_SECONDS).alias("per_second"),
        )

    merge_funcs = {
        "n_requests": F.sum,
        "per_second": lambda _: F.sum("n_requests") / RATE_WINDOW_SECONDS,
    }
    rates = AggregateTable(
        output.table("request_rates"), ["window_start", "server_name"], merge_funcs
    )
    filtered_df = log.filter(is_counted_request()).select(
        *_DEDUP_COLUMNS, "server_name", "requested_at"
    )
    output.start_without_copies(
        "request_rates",
        filtered_df,
        *_DEDUP_COLUMNS,
        make_totals_writer(rates, aggregate),
    )
    return rates.table


def keep_windows(log: DataFrame, output: StreamOutput) -> StoredTable:
    """Maintain ``n_on_time`` and ``n_late`` per server and 15-second window in ``request_windows``.

    A request is late if it was logged more than 30 seconds after its event time. Late requests and
    those with a null event time are also appended to the ``stragglers`` table.
    """
    window = F.window("requested_at", f"{SAMPLE_INTERVAL_SECONDS} seconds")

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy(
            "server_name", window["end"].alias("window_end")
        ).agg(
            F.count_if(~_is_late()).alias("n_on_time"),
            F.count_if(_is_late()).alias("n_late"),
        )

    def filter_late_or_null_time(requests_df: DataFrame) -> DataFrame:
        return requests_df.filter(F.col("requested_at").isNull() | _is_late())

    merge_funcs = {"n_on_time": F.sum, "n_late": F.sum}
    windows = AggregateTable(
        output.table("request_windows"), ["window_end", "server_name"], merge_funcs
    )
    writers = make_totals_writer(windows, aggregate), make_append_writer(
        output.table("stragglers"), filter_late_or_null_time
    )
    output.start_without_copies(
        "request_windows", log.filter(is_counted_request()), *_DEDUP_COLUMNS, *writers
    )
    return windows.table


def _is_late() -> Column:
    delay_micros = F.unix_micros("logged_at") - F.unix_micros("requested_at")
    return delay_micros > LATE_THRESHOLD_SECONDS * 10**6
