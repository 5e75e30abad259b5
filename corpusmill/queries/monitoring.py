"""Request count queries over the server request log and metrics scrapes."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import counters, requests, scrapes
from corpusmill.plans.monitoring import ingest_scrapes, load_request_log
from corpusmill.sources.tables import read_table
from corpusmill.workspace import new_work_folder


def request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests overall and by server, by path and by method."""
    return requests.count_by_dimensions(
        _read_request_log(spark, data_dir), ["server_name", "url_path", "http_method"]
    )


def request_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series of the fleet-wide request count at 15-second intervals."""
    return requests.build_request_time_series(_read_request_log(spark, data_dir))


def request_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly request counts per path in daily batches and return the stored table."""
    return load_request_log(
        _read_request_log(spark, data_dir), new_work_folder(spark, "request-counts")
    ).read()


def scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all scrapes and return the samples. Malformed lines and failed scrapes are stored separately."""
    return ingest_scrapes(
        _read_scrapes(spark, data_dir), new_work_folder(spark, "samples")
    ).read()


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a server's metrics could not be scraped."""
    return scrapes.find_outages(_read_scrapes(spark, data_dir))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's request counter increase per five-minute window, accounting for resets."""
    return counters.compute_window_increase(
        scrapes.readings(_read_scrapes(spark, data_dir))
    )


def counter_fleet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the scraped counters to a common 15-second grid and sum them across live servers."""
    return counters.build_fleet_series(scrapes.readings(_read_scrapes(spark, data_dir)))


def counter_vs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scraped counter with the request log per server and hour."""
    readings_df = scrapes.readings(_read_scrapes(spark, data_dir))
    return counters.reconcile_with_request_log(
        readings_df, _read_request_log(spark, data_dir)
    )


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests")


def _read_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_scrapes")
