"""Final output tables of the streaming jobs. Each job is stopped midway and resumed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.plans.prepare import prepare_splits
from corpusmill.queries.corpus import union_saved_splits
from corpusmill.queries.inputs import (
    build_corpus_settings,
    fit_and_reload_cleaner,
    fit_and_reload_tokenizer,
)
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.tables import read_table
from corpusmill.streaming import counters, inventory, loads, requests, texts
from corpusmill.streaming.backfill import backfill


def request_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running request count per server."""
    return _backfill_and_read(requests.keep_totals, spark, data_dir, "http_requests")


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request rate per server over five-minute windows that slide every minute."""
    return _backfill_and_read(requests.keep_rates, spark, data_dir, "http_requests")


def request_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late requests per server in 15-second tumbling windows."""
    return _backfill_and_read(requests.keep_windows, spark, data_dir, "http_requests")


def scrape_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metric scrape once on arrival and return all samples."""
    return _backfill_and_read(loads.keep_samples, spark, data_dir, "metric_scrapes")


def counter_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's request total from its scraped counter, accounting for resets."""
    return _backfill_and_read(
        counters.keep_counter_totals, spark, data_dir, "metric_scrapes"
    )


def objects_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that still exist after applying all uploads and deletes."""
    return _backfill_and_read(
        inventory.keep_inventory, spark, data_dir, "uploads", "object_calls"
    )


def clean_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label-encode each incoming text with the saved cleaner."""
    job = partial(texts.clean_updates, cleaner=fit_and_reload_cleaner(spark, data_dir))
    cleaned = _backfill_and_read(job, spark, data_dir, "text_updates")
    return cleaned.select("update_id", "text_id", "clean_text", "label_id")


def tokenize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each incoming text as padded ids with the saved tokenizer and flag truncation."""
    job = partial(
        texts.encode_updates, tokenizer=fit_and_reload_tokenizer(spark, data_dir)
    )
    return _backfill_and_read(job, spark, data_dir, "text_updates")


def word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running word counts per language for the incoming texts."""
    return _backfill_and_read(texts.keep_word_counts, spark, data_dir, "text_updates")


def splits_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each update into the saved splits on arrival and return all resulting texts."""
    settings = build_corpus_settings(spark, data_dir)
    prepare_splits(spark, settings)
    job = partial(loads.keep_splits_current, settings=settings)
    return union_saved_splits(
        backfill(job, _read_history(spark, data_dir, "text_updates")).load()
    )


def _backfill_and_read(
    job: Callable[..., StoredTable], spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    return backfill(job, _read_history(spark, data_dir, *tables)).read()


def _read_history(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return {
        schemas.ARRIVAL_TIME_COLUMNS[name]: read_table(spark, data_dir, name)
        for name in tables
    }
