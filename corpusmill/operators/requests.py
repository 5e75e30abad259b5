"""Request counts from server logs. The filters and groupings also work on streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.ordering import SlicedOrder

METRICS_PATH = "/metrics"
SAMPLE_INTERVAL_SECONDS = 15

_WINDOWS_PER_BUCKET = 1440


def is_counted_request() -> Column:
    """Return whether a request increments the counter. Only metrics scrapes are excluded."""
    return ~F.col("url_path").eqNullSafe(METRICS_PATH)


def get_counted_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns for counted requests, deduplicated."""
    return log_df.filter(is_counted_request()).select("request_id", *columns).distinct()


def count_by_dimensions(log_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ``n_requests`` in total and per ``group_value`` of each dimension, in a single pass."""

    def build_group_key(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("grouped_by"), value.cast("string").alias("group_value")
        )

    total_key = build_group_key("total", F.lit(None))
    group_keys = F.array(
        total_key, *[build_group_key(name, F.col(name)) for name in dimensions]
    )
    exploded_df = get_counted_requests(log_df, *dimensions).select(
        F.inline(group_keys), F.lit(1).alias("n")
    )
    zero_total_df = log_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(total_key)), "id"
    )
    return (
        exploded_df.union(zero_total_df)
        .groupBy("grouped_by", "group_value")
        .agg(F.sum("n").alias("n_requests"))
    )


def build_request_time_series(
    log_df: DataFrame,
    group_cols: Sequence[str] = (),
    step_seconds: int = SAMPLE_INTERVAL_SECONDS,
) -> DataFrame:
    """Return ``n_requests`` and ``running_total`` at the ``window_end`` of each non-empty window."""
    window = F.window("requested_at", f"{step_seconds} seconds")
    counts_df = (
        get_counted_requests(log_df, *group_cols, "requested_at")
        .groupBy(*group_cols, window["end"].alias("window_end"))
        .agg(F.count("*").alias("n_requests"))
    )
    slice_no = F.floor(
        F.unix_seconds("window_end") / (step_seconds * _WINDOWS_PER_BUCKET)
    )
    ordering = SlicedOrder(group_cols, ["window_end"], slice_no)
    return ordering.running_sum(counts_df, "n_requests", "running_total")


def hourly_counts(log_df: DataFrame) -> DataFrame:
    """Return ``n_requests`` and ``last_logged_at`` for each UTC ``hour_start`` and ``url_path``."""
    return (
        get_counted_requests(log_df, "url_path", "requested_at", "logged_at")
        .groupBy(
            F.window("requested_at", "1 hour")["start"].alias("hour_start"), "url_path"
        )
        .agg(
            F.count("*").alias("n_requests"), F.max("logged_at").alias("last_logged_at")
        )
    )
