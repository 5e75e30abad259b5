"""Write streams to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusmill.operators.running_totals import (
    LOAD_ID_COLUMN,
    DeduplicationIndex,
    AggregateTable,
)
from corpusmill.session import get_parallelism, run_concurrently
from corpusmill.sources import files
from corpusmill.sources.day_folders import DayPartitionedTable
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize, tidying_up

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily modifies the session config, so starts must be serialized.
_query_start_lock = Lock()


class StreamOutput:
    """The output folder for a streaming job's tables and checkpoints.

    A job started on an existing folder resumes from its checkpoint. If ``every`` is a trigger
    interval, such as ``"1 minute"``, the job runs until stopped. Otherwise it processes all
    available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def table(self, name: str) -> StoredTable:
        """Return one of the job's output tables. It is safe to read while the job runs."""
        return StoredTable(self.spark, self.folder, name)

    def upsert(
        self, name: str, aggregated_df: DataFrame, key: Sequence[str]
    ) -> StoredTable:
        """Start upserting a streaming aggregation into a table. Only changed groups are written."""
        table = self.table(name)
        self.start(
            name,
            aggregated_df,
            lambda changes_df, _: table.upsert(changes_df, key),
            "update",
        )
        return table

    def start_without_copies(
        self,
        name: str,
        stream_df: DataFrame,
        key: str,
        time_col: str,
        *batch_writers: BatchWriter,
    ) -> None:
        """Like ``start``, but deduplicate on ``key``, no matter how late a duplicate arrives.

        The first row for each key is kept. Duplicates must have the same ``time_col`` value,
        because the deduplication index is partitioned by its day.
        """
        dedup_index = DeduplicationIndex(
            DayPartitionedTable(files.join(self.folder, "seen", name), time_col), key
        )

        def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            new_df = materialize(
                dedup_index.unseen(
                    batch_df, batch_id, F.col(LOAD_ID_COLUMN) < batch_id
                ),
                "new-rows",
            )
            run_concurrently(
                self.spark,
                *(
                    partial(write, new_df, batch_id)
                    for write in (dedup_index.record, *batch_writers)
                ),
            )

        self.start(name, stream_df, write_new_rows)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        mode: str = "append",
    ) -> None:
        """Start a ``foreachBatch`` query that calls ``write_batch``, which must be idempotent."""

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with tidying_up(self.spark):
                write_batch(batch_df, batch_id)

        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**self._trigger)
            .option("checkpointLocation", files.join(self.folder, "progress", name))
            .foreachBatch(write_with_cleanup)
        )
        with _query_start_lock, _state_store_defaults(stream_df.sparkSession):
            self.queries.append(writer.start())

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An unfinished micro-batch is replayed on restart."""
        while self.queries:
            self.queries.pop().stop()


def make_append_writer(table: StoredTable, transform: Transform) -> BatchWriter:
    """Return a writer that appends each transformed batch. A replay overwrites the earlier load."""
    return lambda batch_df, batch_id: table.append(
        transform(batch_df), f"batch-{batch_id}"
    )


def make_totals_writer(totals: AggregateTable, aggregate: Transform) -> BatchWriter:
    """Return a writer that merges batch aggregates into ``totals``, skipping committed batches."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals.table.notes().get("batch_no") != batch_id:
            totals.add(aggregate(batch_df), {"batch_no": batch_id})

    return merge_batch


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to one RocksDB state store per task. Explicit settings take priority."""
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
