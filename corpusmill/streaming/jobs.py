"""Registry of streaming jobs, which read from folders of continuously arriving Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from corpusmill import schemas
from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.settings import Settings
from corpusmill.sources.tables import table_path
from corpusmill.streaming import counters, inventory, loads, requests, texts
from corpusmill.streaming.runner import StreamOutput

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class StreamJob:
    """A job's entry point, its source tables and an optional loader for its saved state."""

    start: Callable
    tables: tuple[str, ...]
    saved_state: Callable[[SparkSession, Settings], object] | None = None


def _load_cleaner(spark: SparkSession, settings: Settings) -> Cleaner:
    return Cleaner.load(spark, settings.folders)


def _load_tokenizer(spark: SparkSession, settings: Settings) -> Tokenizer:
    return Tokenizer.load(spark, settings.folders.vectorizer)


def _get_settings(spark: SparkSession, settings: Settings) -> Settings:
    return settings


JOBS = {
    "request-totals": StreamJob(requests.keep_totals, ("http_requests",)),
    "request-rates": StreamJob(requests.keep_rates, ("http_requests",)),
    "request-windows": StreamJob(requests.keep_windows, ("http_requests",)),
    "samples": StreamJob(loads.keep_samples, ("metric_scrapes",)),
    "counter-totals": StreamJob(counters.keep_counter_totals, ("metric_scrapes",)),
    "inventory": StreamJob(inventory.keep_inventory, ("uploads", "object_calls")),
    "word-counts": StreamJob(texts.keep_word_counts, ("text_updates",)),
    "clean-texts": StreamJob(texts.clean_updates, ("text_updates",), _load_cleaner),
    "encoded-texts": StreamJob(
        texts.encode_updates, ("text_updates",), _load_tokenizer
    ),
    "splits": StreamJob(loads.keep_splits_current, ("text_updates",), _get_settings),
}


def start_job(
    name: str, data_dir: str, output: StreamOutput, settings: Settings | None = None
) -> None:
    """Start a job from ``JOBS``, streaming from the ``<table>.parquet`` folders in ``data_dir``."""
    spark, job = output.spark, JOBS[name]
    if job.saved_state and not settings:
        raise ValueError(
            f"The job {name} needs the settings under which its state was saved."
        )
    extra_args = [job.saved_state(spark, settings)] if job.saved_state else []
    streams = [
        spark.readStream.schema(schemas.TABLES[table])
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(table_path(data_dir, table))
        for table in job.tables
    ]
    job.start(*streams, output, *extra_args)
