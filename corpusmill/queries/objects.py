"""Bulk object store operations, with objects from ``uploads`` and requests from ``object_calls``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.object_names import object_path
from corpusmill.operators import object_log
from corpusmill.operators.object_log import get_latest_uploads
from corpusmill.plans import storage
from corpusmill.queries.inputs import create_populated_store
from corpusmill.sources.scratch_store import ScratchStore
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.tables import read_table
from corpusmill.sources.transfers import download_files
from corpusmill.workspace import new_work_folder

LAST_SYNC = datetime(2025, 3, 8, tzinfo=UTC)


def objects_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all objects and return each upload's status: stored, replaced or rejected."""
    uploads_df = read_table(spark, data_dir, "uploads")
    return storage.get_upload_statuses(
        uploads_df, storage.upload_objects(ScratchStore(spark), uploads_df)
    )


def objects_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object's size and digest for each download call, if the object exists."""
    calls_df = _read_calls(spark, data_dir, "download")
    return storage.process_downloads(create_populated_store(spark, data_dir), calls_df)


def objects_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the object is in the store for each existence check."""
    return storage.process_existence_checks(
        create_populated_store(spark, data_dir), _read_calls(spark, data_dir, "exists")
    )


def objects_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bucket both recursively (``all``) and at the top level only (``top``)."""
    store = create_populated_store(spark, data_dir)
    all_objects_df = store.list_objects().withColumn("listing", F.lit("all"))
    top_level_df = store.list_top_level().withColumn("listing", F.lit("top"))
    return all_objects_df.union(top_level_df).select(
        "listing",
        "bucket_name",
        F.col("object_name").alias("entry_name"),
        F.col("n_bytes").isNull().alias("is_folder"),
        "n_bytes",
    )


def objects_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all delete calls and return the saved status of each requested object."""
    status_table = StoredTable(spark, new_work_folder(spark, "purge"))
    return storage.purge(
        create_populated_store(spark, data_dir),
        _read_calls(spark, data_dir, "delete"),
        status_table,
    )


def objects_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested and stored objects, counting those present, missing and unused per bucket."""
    requested_df = _read_calls(spark, data_dir, "exists", "download")
    return storage.audit(
        create_populated_store(spark, data_dir),
        requested_df,
        new_work_folder(spark, "audit"),
    )


def objects_sync(
    spark: SparkSession, data_dir: str, last_sync: datetime = LAST_SYNC
) -> DataFrame:
    """Sync a store from its state at ``last_sync`` to the latest uploads and return each object's action."""
    store = ScratchStore(spark)
    uploads_df = read_table(spark, data_dir, "uploads")
    storage.upload_objects(store, uploads_df.filter(F.col("uploaded_at") < last_sync))
    return store.sync(get_latest_uploads(uploads_df, "payload")).select(
        "bucket_name", "object_name", F.col("action").alias("sync_action"), "n_bytes"
    )


def objects_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the store to a second store and count the objects and bytes copied per bucket."""
    copied_df = storage.mirror(
        create_populated_store(spark, data_dir), ScratchStore(spark)
    )
    return copied_df.groupBy("bucket_name").agg(
        F.count("*").alias("n_objects"), F.sum("n_bytes").alias("n_bytes")
    )


def objects_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each object requested by a download call to a file and return the outcome per object."""
    requested_df = _read_calls(spark, data_dir, "download").withColumn(
        "file_path", object_path()
    )
    return download_files(
        create_populated_store(spark, data_dir),
        requested_df,
        new_work_folder(spark, "downloads"),
    )


def object_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full upload, download and delete lifecycle and summarize the results per bucket."""
    return storage.run_lifecycle(
        ScratchStore(spark),
        read_table(spark, data_dir, "uploads"),
        _read_calls(spark, data_dir, "delete"),
        new_work_folder(spark, "lifecycle"),
    )


def objects_folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects and bytes under every folder, using the latest upload of each object."""
    uploads_df = read_table(spark, data_dir, "uploads")
    return object_log.compute_folder_usage(
        get_latest_uploads(uploads_df, object_log.payload_size())
    )


def objects_exist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the object version as of each existence check or download call."""
    return object_log.resolve_read_versions(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "object_calls"),
    )


def _read_calls(spark: SparkSession, data_dir: str, *call_types: str) -> DataFrame:
    return object_log.filter_calls_by_type(
        read_table(spark, data_dir, "object_calls"), *call_types
    )
