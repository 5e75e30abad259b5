"""Streaming wrappers for the incremental load jobs.

Each job is already idempotent and recovers from interrupted runs, so the stream only has to
deliver every micro-batch at least once and can be stateless.
"""

from pyspark.sql import DataFrame

from corpusmill.plans.monitoring import SAMPLES_TABLE, ingest_scrapes
from corpusmill.plans.updates import merge_into_splits
from corpusmill.settings import Settings
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import StoredTable
from corpusmill.streaming.runner import StreamOutput


def keep_splits_current(
    updates: DataFrame, output: StreamOutput, settings: Settings
) -> SplitsFolder:
    """Merge incoming updates into the splits saved under ``settings``, without refitting."""
    output.start(
        "splits", updates, lambda batch_df, _: merge_into_splits(batch_df, settings)
    )
    return SplitsFolder(output.spark, settings.folders.clean_data)


def keep_samples(scrapes: DataFrame, output: StreamOutput) -> StoredTable:
    """Ingest each scrape exactly once into ``samples``, ``quarantine`` and ``scrapes``."""
    output.start(
        SAMPLES_TABLE,
        scrapes,
        lambda batch_df, _: ingest_scrapes(batch_df, output.folder),
    )
    return output.table(SAMPLES_TABLE)
