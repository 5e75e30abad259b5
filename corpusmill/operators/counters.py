"""Metrics from scraped readings of a cumulative counter that resets to zero on server restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import div
from corpusmill.operators.ordering import SlicedOrder, slice_by_range
from corpusmill.operators.requests import SAMPLE_INTERVAL_SECONDS, get_counted_requests
from corpusmill.operators.scrapes import SCRAPE_ORDER_COLUMNS

_STEPS_PER_SLICE = 240


def is_reset(value: Column, prev_value: Column) -> Column:
    """Return whether the counter decreased, which implies a restart. Null for the first reading."""
    return value < prev_value


def gain(value: Column, prev_value: Column) -> Column:
    """Return the counter's increase: its full value after a reset, and 0 for the first reading."""
    delta = F.when(is_reset(value, prev_value), value).otherwise(value - prev_value)
    return F.coalesce(delta, F.lit(0.0))


def compute_window_increase(
    readings: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Compute the reading count, reset count, ``increase`` and rate per server and window."""
    value = F.col("value")
    prev_value = F.col("before")
    window = F.window("scraped_at", f"{window_seconds} seconds")
    readings, order = slice_by_range(
        readings.distinct(), ["server_name"], SCRAPE_ORDER_COLUMNS
    )
    return (
        order.previous(readings, value, "before")
        .groupBy("server_name", window["start"].alias("window_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_reset(value, prev_value)).alias("n_resets"),
            F.sum(gain(value, prev_value)).alias("increase"),
        )
        .withColumn("per_second", F.col("increase") / window_seconds)
    )


def build_fleet_series(
    readings: DataFrame,
    step_seconds: int = SAMPLE_INTERVAL_SECONDS,
    stale_after_steps: int = 20,
) -> DataFrame:
    """Sum the latest reading of every server at each ``grid_time``, excluding stale readings.

    Each reading is forward-filled only to the grid times at which it is the latest, so the cost
    is one row per server and grid time.
    """
    step_micros = step_seconds * 10**6
    scraped_micros = F.unix_micros("scraped_at")
    next_grid_micros = scraped_micros + F.pmod(-scraped_micros, F.lit(step_micros))
    step = F.col("step")
    latest_per_step = (
        readings.withColumn("step", div(next_grid_micros, step_micros))
        .groupBy("server_name", step)
        .agg(F.max_by("value", F.struct(*SCRAPE_ORDER_COLUMNS)).alias("value"))
    )

    order = SlicedOrder(["server_name"], ["step"], F.floor(step / _STEPS_PER_SLICE))
    last_step = F.least("next_step", step + stale_after_steps) - 1
    return (
        order.following(latest_per_step, step, "next_step")
        .select(F.explode(F.sequence(step, last_step)).alias("step"), "value")
        .groupBy(F.timestamp_micros(step * step_micros).alias("grid_time"))
        .agg(F.count("*").alias("n_servers"), F.sum("value").alias("counter_sum"))
    )


def reconcile_with_request_log(
    readings: DataFrame, request_log: DataFrame
) -> DataFrame:
    """Compare counter increases with the requests logged between readings, per server and UTC hour.

    Requests and readings are unioned into one timeline and grouped by the next reading.
    Each group is one scrape interval, containing its opening reading and the requests within it.
    """
    requests = get_counted_requests(request_log, "server_name", "requested_at").dropna(
        subset="requested_at"
    )
    timeline = requests.withColumnRenamed("requested_at", "at").unionByName(
        readings.distinct().withColumnRenamed("scraped_at", "at"),
        allowMissingColumns=True,
    )
    # Requests have a null scrape_id, so they sort before a reading with the same timestamp.
    timeline, order = slice_by_range(
        timeline, ["server_name"], ["at", "scrape_id", "request_id"]
    )
    reading = F.when(
        F.col("scrape_id").isNotNull(), F.struct("at", "scrape_id", "value")
    )
    intervals = (
        order.following(timeline, reading, "closing")
        .groupBy("server_name", "closing")
        .agg(F.max("value").alias("opening"), F.count("request_id").alias("n_logged"))
        .filter(F.col("opening").isNotNull() & F.col("closing").isNotNull())
        .withColumn("gain", gain(F.col("closing.value"), F.col("opening")))
    )
    hour = F.window("closing.at", "1 hour")["start"]
    return intervals.groupBy("server_name", hour.alias("hour_start")).agg(
        F.count("*").alias("n_intervals"),
        F.sum("gain").alias("increase"),
        F.sum("n_logged").alias("n_logged"),
        F.count_if(F.col("gain") != F.col("n_logged")).alias("n_differing"),
    )
