"""Derive outcomes, samples and outages from scrapes of the servers' metrics endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.ordering import slice_by_range

TIMEOUT_MS = 10_000
REQUEST_COUNTER = "server_request_counter"
SCRAPE_ORDER_COLUMNS = ("scraped_at", "scrape_id")

_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# A sample line: metric name, optional labels, value, and optional timestamp in epoch milliseconds.
_SAMPLE_PATTERN = (
    r"(?s)\A([A-Za-z_:][A-Za-z0-9_:]*+)(?:\{(.*)\})?"
    rf" (?:([+-]?{_UNSIGNED_NUMBER_PATTERN})|NaN|[+-]Inf)(?: ([0-9]{{1,13}}))?\z"
)


def timed_out() -> Column:
    """Return whether a scrape exceeded the timeout."""
    return F.col("duration_ms") > TIMEOUT_MS


def is_successful_scrape() -> Column:
    """Return whether a scrape got an HTTP 200 response within the timeout."""
    return F.col("http_status").eqNullSafe(200) & ~timed_out()


def outcome() -> Column:
    """Classify a scrape as ``ok``, ``timeout`` or ``failed``."""
    return (
        F.when(is_successful_scrape(), "ok")
        .when(timed_out(), "timeout")
        .otherwise("failed")
    )


def samples(scrapes_df: DataFrame) -> DataFrame:
    """Parse successful scrapes into one row per well-formed line. NaN and infinities become null."""
    # Lines never contain a newline, so it can delimit all four capture groups from a single match.
    parts = F.split(F.regexp_replace("line", _SAMPLE_PATTERN, "$1\n$2\n$3\n$4"), "\n")
    name, labels, value, millis = (F.col("parts")[i] for i in range(4))
    sample_timestamp = F.timestamp_millis(F.nullif(millis, F.lit("")).cast("bigint"))
    return (
        _extract_content_lines(scrapes_df)
        .filter(F.col("line").rlike(_SAMPLE_PATTERN))
        .withColumn("parts", parts)
        .select(
            "scrape_id",
            "line_no",
            "server_name",
            name.alias("metric_name"),
            labels.alias("label_text"),
            F.nullif(value, F.lit("")).cast("double").alias("sample_value"),
            F.coalesce(sample_timestamp, "scraped_at").alias("sampled_at"),
        )
    )


def find_malformed_lines(scrapes_df: DataFrame) -> DataFrame:
    """Return the non-empty lines of successful scrapes that are neither samples nor comments."""
    malformed_df = _extract_content_lines(scrapes_df).filter(
        ~F.col("line").rlike(_SAMPLE_PATTERN)
    )
    return malformed_df.select("scrape_id", "line_no", "line")


def readings(scrapes_df: DataFrame, metric_name: str = REQUEST_COUNTER) -> DataFrame:
    """Extract the ``value`` of an unlabelled counter from each successful scrape that reports it.

    Duplicate scrapes produce duplicate rows, which are cheap to deduplicate without the bodies.
    """
    pattern = rf"(?:\A|\n)\Q{metric_name}\E ({_UNSIGNED_NUMBER_PATTERN})(?:\n|\z)"
    first_match = F.slice(F.regexp_extract_all("scrape_body", F.lit(pattern), 1), 1, 1)
    value = F.explode(first_match.cast("array<double>")).alias("value")
    return scrapes_df.filter(is_successful_scrape()).select(
        "server_name", *SCRAPE_ORDER_COLUMNS, value
    )


def find_outages(scrapes_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed scrapes, grouped by the next successful scrape."""
    status_df = scrapes_df.select(
        "server_name",
        *SCRAPE_ORDER_COLUMNS,
        is_successful_scrape().alias("ok"),
        timed_out().alias("timed_out"),
    ).distinct()
    status_df, ordering = slice_by_range(
        status_df, ["server_name"], SCRAPE_ORDER_COLUMNS
    )
    success_key = F.when(F.col("ok"), F.struct(*SCRAPE_ORDER_COLUMNS))
    outages_df = (
        ordering.following(status_df, success_key, "recovery")
        .filter(~F.col("ok"))
        .groupBy("server_name", "recovery")
        .agg(
            F.min(F.struct(*SCRAPE_ORDER_COLUMNS)).alias("first"),
            F.count("*").alias("n_failed"),
            F.count_if("timed_out").alias("n_timeouts"),
        )
    )
    return outages_df.select(
        F.col("first.scrape_id").alias("first_scrape_id"),
        "server_name",
        F.col("first.scraped_at").alias("started_at"),
        F.col("recovery.scraped_at").alias("recovered_at"),
        "n_failed",
        "n_timeouts",
    )


def _extract_content_lines(scrapes_df: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("scrape_body", "\n")).alias("position", "line")
    return (
        scrapes_df.filter(is_successful_scrape())
        .select("server_name", *SCRAPE_ORDER_COLUMNS, lines)
        .filter((F.col("line") != "") & ~F.col("line").startswith("#"))
        .withColumn("line_no", F.col("position") + 1)
    )
