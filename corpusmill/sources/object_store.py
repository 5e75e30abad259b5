"""Bulk object store operations that take and return DataFrames of objects."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusmill.functions.object_names import (
    OBJECT_KEY,
    is_valid_bucket,
    is_valid_object,
    is_valid_path,
)
from corpusmill.session import get_parallelism
from corpusmill.sources import csv_ranges, files
from corpusmill.sources.object_tasks import Action, StoreConnection
from corpusmill.workspace import materialize, materialize_and_count

REQUESTS_PER_WALK = 2048
BYTES_PER_RANGE = 8 * 2**20
OBJECT_SCHEMA = "bucket_name string, object_name string, n_bytes bigint"

_RESULT_SCHEMA = "n_bytes bigint, action string"


class ObjectStore:
    """Buckets of objects under a root, which is a shared directory or a ``pyarrow.fs`` URI.

    Objects are keyed by ``bucket_name`` and ``object_name``. All requests run on executors and are
    hash-partitioned on the full key, so a large bucket does not cause skew. Invalid names are
    filtered out before any request. Methods that modify the store run eagerly and return a
    materialized DataFrame, so reading the result again has no side effects.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualified(spark, root)

    def create_buckets(self, names_df: DataFrame) -> None:
        """Create each valid bucket in ``names_df`` that does not already exist."""
        buckets_df = names_df.select("bucket_name").where(is_valid_bucket()).distinct()
        self._each(
            buckets_df, StoreConnection.create_bucket, "bucket_name string"
        ).count()

    def upload(self, objects_df: DataFrame) -> DataFrame:
        """Upload each row's ``payload`` atomically. Object keys must be unique.

        Any valid name can be stored, even one that is also another object's directory. In the
        result, ``payload`` is replaced by ``n_bytes`` and ``action``, which is always ``stored``.
        """
        return self._send(objects_df, StoreConnection.put, _RESULT_SCHEMA)

    def sync(self, objects_df: DataFrame) -> DataFrame:
        """Like ``upload``, but write only ``added`` or ``updated`` objects and skip ``unchanged``.

        All comparisons finish before any write, so a retried task cannot mistake its own earlier
        write for an unchanged object.
        """
        plan_df = self._send(
            objects_df, StoreConnection.compare, f"{_RESULT_SCHEMA}, payload binary"
        )
        written_df = self.upload(plan_df.withColumnRenamed("action", "_planned"))
        written_df = written_df.withColumn("action", F.col("_planned")).drop("_planned")
        return (
            plan_df.where(F.col("action") == "unchanged")
            .drop("payload")
            .unionByName(written_df)
        )

    def stat(self, keys_df: DataFrame) -> DataFrame:
        """Return ``n_bytes`` for each distinct key that exists, without reading any content."""
        return self._each(self._requests(keys_df), StoreConnection.stat, OBJECT_SCHEMA)

    def download(self, keys_df: DataFrame) -> DataFrame:
        """Return ``n_bytes`` and ``payload`` for each distinct key that exists."""
        schema = f"{OBJECT_SCHEMA}, payload binary"
        return self._each(self._requests(keys_df), StoreConnection.get, schema)

    def download_lines(self, listing_df: DataFrame) -> DataFrame:
        """Download the listed objects in chunks, with only complete lines in each ``payload``.

        The chunks of a large object are distributed across tasks, so objects can be of any size.
        """
        schema = f"{OBJECT_SCHEMA}, payload binary"
        return self._each(
            repartition_requests(_split_into_byte_ranges(listing_df)),
            StoreConnection.get_lines,
            schema,
        )

    def download_csv(self, listing_df: DataFrame) -> DataFrame:
        """Like ``download_lines``, but each chunk holds complete CSV records from offset ``start``.

        An object spanning multiple byte ranges is read twice, first to find its record boundaries.
        """

        def scan_range(store: StoreConnection, /, **byte_range: object) -> list[dict]:
            chunks = store.get_lines(**byte_range)
            return [
                chunk | csv_ranges.scan_quote_state(chunk["start"], chunk["payload"])
                for chunk in chunks
            ]

        is_large = F.col("n_bytes") >= BYTES_PER_RANGE
        scan_ranges_df = repartition_requests(
            _split_into_byte_ranges(listing_df.where(is_large))
        )
        quote_states_df = self._each(
            scan_ranges_df,
            scan_range,
            f"{OBJECT_SCHEMA}, {csv_ranges.QUOTE_STATE_SCHEMA}",
        )
        ranges_df = csv_ranges.compute_record_ranges(quote_states_df).union(
            _split_into_byte_ranges(listing_df.where(~is_large))
        )
        schema = f"{OBJECT_SCHEMA}, start bigint, payload binary"
        return self._each(
            repartition_requests(ranges_df), StoreConnection.get_lines, schema
        )

    def list_buckets(self) -> DataFrame:
        """Return the ``bucket_name`` of every bucket."""
        single_row_df = self.spark.range(1, numPartitions=1)
        return self._each(
            single_row_df, lambda store, **_: store.buckets(), "bucket_name string"
        )

    def list_top_level(self, bucket: str = "") -> DataFrame:
        """List the top-level entries of one bucket, or of all buckets by default.

        Directory entries end in ``/`` and have a null size.
        """
        buckets_df = repartition_requests(self._folders(bucket).select("bucket_name"))
        entries_df = self._each(buckets_df, StoreConnection.top_level, OBJECT_SCHEMA)
        return self._each(
            repartition_requests(entries_df), StoreConnection.confirm, OBJECT_SCHEMA
        )

    def list_objects(self, under: str = "") -> DataFrame:
        """List objects with their ``n_bytes``, optionally ``under`` a ``bucket`` or ``bucket/dir``.

        The listing runs eagerly and reads no content. Each walk makes a bounded number of requests
        and returns the entries it did not visit. These are repartitioned for the next iteration,
        so listing a large bucket fans out across the cluster.
        """
        walk = partial(StoreConnection.walk, max_requests=REQUESTS_PER_WALK)

        def initial_walk(store: StoreConnection, /, **location: str) -> Iterator[dict]:
            return chain(walk(store, **location), store.set_aside(**location))

        is_pending = F.col("n_bytes").isNull()
        pending_df, result_dfs = self._folders(under), []
        while True:
            walked_df = self._each(
                repartition_requests(pending_df),
                walk if result_dfs else initial_walk,
                OBJECT_SCHEMA,
            )
            entries_df, n_pending = materialize_and_count(
                walked_df, is_pending, "listing"
            )
            result_dfs.append(entries_df.where(~is_pending))
            if not n_pending:
                return reduce(DataFrame.union, result_dfs)
            pending_df = entries_df.where(is_pending).select(*OBJECT_KEY)

    def _folders(self, path: str) -> DataFrame:
        """Return the listing roots: the directory at a valid ``path``, or all buckets if empty."""
        if not path:
            return self.list_buckets().withColumn("object_name", F.lit(""))
        path = path.removesuffix("/")
        bucket, _, prefix = f"{path}/".partition("/")
        root_df = self.spark.range(1, numPartitions=1).select(
            F.lit(bucket), F.lit(prefix)
        )
        return root_df.toDF(*OBJECT_KEY).where(
            is_valid_bucket() & is_valid_path(F.lit(path))
        )

    def _send(
        self, objects_df: DataFrame, action: Action, result_schema: str
    ) -> DataFrame:
        """Eagerly apply an action to each valid object's payload, passing other columns through."""

        def apply_action(
            store: StoreConnection, /, payload: bytes, **row: object
        ) -> list[dict]:
            (result,) = action(store, row["bucket_name"], row["object_name"], payload)
            return [row | result]

        if self._is_mounted():
            files.make_folder(self.spark, self.root)
        valid_df = objects_df.where(is_valid_object() & F.col("payload").isNotNull())
        passthrough_schema = valid_df.drop(
            "payload", "n_bytes", "action"
        ).schema.toDDL()
        return materialize(
            self._each(
                valid_df, apply_action, f"{passthrough_schema}, {result_schema}"
            ),
            "writes",
        )

    def _requests(self, keys_df: DataFrame) -> DataFrame:
        return repartition_requests(
            keys_df.select(*OBJECT_KEY).where(is_valid_object()).distinct()
        )

    def _each(self, df: DataFrame, action: Action, schema: str) -> DataFrame:
        """Run an action on every row. A mounted root on the driver must be visible to all tasks."""
        must_exist = self._is_mounted() and files.exists(self.spark, self.root)
        return execute_requests(
            df, partial(StoreConnection, self.root, must_exist), action, schema
        )

    def _is_mounted(self) -> bool:
        return self.root.startswith("file:")


def repartition_requests(df: DataFrame) -> DataFrame:
    """Repartition to full parallelism, since the rows are small but each one costs a request.

    Partition by a hash of the row rather than by its columns. After a ``distinct``, Spark would
    treat the latter as redundant and then coalesce the partitions because they are so small.
    """
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(*df.columns))


def execute_requests(
    df: DataFrame, connect: Callable, action: Action, schema: str
) -> DataFrame:
    """Run ``action`` on every row, calling ``connect`` once per task, and return the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return connect().run(action, batches, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _split_into_byte_ranges(listing_df: DataFrame) -> DataFrame:
    start_offsets = F.sequence(F.lit(0), "n_bytes", F.lit(BYTES_PER_RANGE))
    return (
        listing_df.where(is_valid_object())
        .select(*OBJECT_KEY, F.explode(start_offsets).alias("start"))
        .withColumn("stop", F.col("start") + BYTES_PER_RANGE)
    )
