"""Incremental ingestion of request logs and metrics scrapes."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.requests import hourly_counts
from corpusmill.operators.running_totals import (
    LOAD_ID_COLUMN,
    DeduplicationIndex,
    AggregateTable,
)
from corpusmill.operators.scrapes import find_malformed_lines, outcome, samples
from corpusmill.session import run_concurrently
from corpusmill.sources import files
from corpusmill.sources.day_folders import DayPartitionedTable, day_no
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize, materialize_and_count, tidying_up

SAMPLES_TABLE = "samples"

_log = logging.getLogger(__name__)


def load_request_log(log_df: DataFrame, folder: str) -> StoredTable:
    """Merge requests into ``hourly_counts`` one UTC day of ``logged_at`` at a time, oldest first.

    Requests are deduplicated against committed loads, so ``log_df`` may be the full log or only
    its new files, late-arriving data is supported, and an interrupted job resumes without double
    counting. The log is scanned once. Requests with a null ``requested_at`` are quarantined in the
    ``untimed_requests`` table.
    """
    table = StoredTable(log_df.sparkSession, folder, "hourly_counts")
    aggregations = {"n_requests": F.sum, "last_logged_at": F.max}
    counts = AggregateTable(table, ("hour_start", "url_path"), aggregations)
    with tidying_up(log_df.sparkSession):
        by_day = materialize(
            log_df.select("*", day_no("logged_at")), "log", by="day_no"
        )
        for day in sorted(by_day.select(F.collect_set("day_no")).first()[0]):
            _load_day(
                by_day.filter(F.col("day_no") == day).drop("day_no"),
                day,
                counts,
                folder,
            )
    if not table.exists():
        counts.add(hourly_counts(log_df), {})
    return table


def ingest_scrapes(scrapes: DataFrame, folder: str) -> StoredTable:
    """Append new scrapes to the ``samples``, ``quarantine`` and ``scrapes`` tables.

    The ``scrapes`` table records each scrape's outcome and is written last to commit the load. If
    a load fails before that, the next one reuses its load ID and overwrites its partial output.
    """
    spark = scrapes.sparkSession
    scrape_table = StoredTable(spark, folder, "scrapes")
    sample_table = StoredTable(spark, folder, SAMPLES_TABLE)
    n_loads = scrape_table.notes().get("n_loads", len(scrape_table.loads()))
    load_id = f"load-{n_loads}"
    new_df = scrapes.dropDuplicates(["scrape_id"])
    if scrape_table.exists():
        min_id, max_id = scrapes.select(F.min("scrape_id"), F.max("scrape_id")).first()
        candidates = scrape_table.read().filter(
            F.col("scrape_id").between(min_id, max_id)
        )
        new_df = new_df.join(candidates, "scrape_id", "left_anti")
    new_df = materialize(new_df, "scrapes")
    run_concurrently(
        spark,
        lambda: sample_table.append(samples(new_df), load_id),
        lambda: StoredTable(spark, folder, "quarantine").append(
            find_malformed_lines(new_df), load_id
        ),
    )
    outcomes = new_df.withColumn("outcome", outcome()).drop("scrape_body")
    scrape_table.append(outcomes, load_id, {"n_loads": n_loads + 1})
    return sample_table


def _load_day(
    requests: DataFrame, day: int, counts: AggregateTable, folder: str
) -> None:
    """Load one day's new requests, committing the load ID atomically with the updated counts."""
    spark = requests.sparkSession
    load_id = uuid.uuid4().hex
    day_key = f"day-{day}"
    dedup_index = DeduplicationIndex(
        DayPartitionedTable(files.join(folder, "seen_requests"), "logged_at"),
        "request_id",
    )
    committed_ids = counts.table.notes().get(day_key, [])
    unseen_df = dedup_index.unseen(
        requests, load_id, F.col(LOAD_ID_COLUMN).isin(committed_ids)
    )
    new_df, n_new = materialize_and_count(unseen_df, F.lit(True), "new-requests")
    if not n_new:
        return
    _log.info("Loading %d requests logged on day %d since 1970", n_new, day)
    untimed_df = new_df.filter(F.col("requested_at").isNull())
    quarantine_load_id = f"{day_key}-{len(committed_ids)}"
    run_concurrently(
        spark,
        lambda: dedup_index.record(new_df, load_id),
        lambda: StoredTable(spark, folder, "untimed_requests").append(
            untimed_df, quarantine_load_id
        ),
    )
    counts.add(hourly_counts(new_df), {day_key: [*committed_ids, load_id]})
