"""Object store jobs: uploads, existence checks, downloads, mirroring, audits and purges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.object_names import OBJECT_KEY, is_valid_object, object_path
from corpusmill.operators.joins import salted_join
from corpusmill.operators.object_log import (
    is_valid_upload,
    get_latest_uploads,
    reconcile_inventory,
)
from corpusmill.session import run_concurrently
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.scratch_store import ScratchStore
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.transfers import upload_files
from corpusmill.workspace import materialize


class StoreMismatchError(RuntimeError):
    """Raised when an uploaded object is missing or altered, or a deleted object still exists."""


def upload_objects(store: ObjectStore, uploads: DataFrame) -> DataFrame:
    """Write the latest valid upload for each object key, creating buckets as needed. Idempotent.

    Returns the written objects with their ``upload_id`` and payload checksum, ``sha256_hex``.
    """
    return store.upload(
        get_latest_uploads(uploads, "upload_id", "payload").select(
            "*", _payload_checksum()
        )
    )


def get_upload_statuses(uploads: DataFrame, written: DataFrame) -> DataFrame:
    """Return each upload's ``status``: stored, replaced or rejected.

    ``written`` is the result of ``upload_objects``.
    """
    validated_df = uploads.select(
        "upload_id", is_valid_upload().alias("is_valid")
    ).distinct()
    status = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col("action").isNull(), "replaced")
        .otherwise("stored")
    )
    return validated_df.join(written, "upload_id", "left").select(
        "upload_id", status.alias("status"), "n_bytes"
    )


def process_existence_checks(store: ObjectStore, calls: DataFrame) -> DataFrame:
    """Return whether each distinct call's object was ``found``, checking each object once."""
    return _join_call_results(calls, store.stat(calls)).select("call_id", "found")


def process_downloads(store: ObjectStore, calls: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each distinct call's object, downloading each object once."""
    downloaded = store.download(calls).select(
        *OBJECT_KEY, "n_bytes", _payload_checksum()
    )
    return _join_call_results(calls, downloaded).select(
        "call_id", "found", "n_bytes", "sha256_hex"
    )


def mirror(source: ObjectStore, target: ObjectStore) -> DataFrame:
    """Copy missing or changed objects from ``source`` to ``target`` and report what was copied."""
    manifest = source.list_objects().withColumn("file_path", object_path())
    return upload_files(target, manifest, source.root).drop("file_path")


def audit(store: ObjectStore, expected_df: DataFrame, folder: str) -> DataFrame:
    """Save the ``missing`` and ``unused`` tables in ``folder`` and return a per-bucket summary."""
    spark = store.spark
    states = materialize(
        reconcile_inventory(store.list_objects(), expected_df), "object-states"
    )
    is_missing = F.col("state") == "missing"
    is_unused = F.col("state") == "unused"
    missing = states.filter(is_missing).select(*OBJECT_KEY)
    unused = states.filter(is_unused).drop("state")
    run_concurrently(
        spark,
        lambda: StoredTable(spark, folder, "missing").replace(missing),
        lambda: StoredTable(spark, folder, "unused").replace(unused),
    )
    return states.groupBy("bucket_name").agg(
        F.count_if(F.col("state") == "present").alias("n_present"),
        F.count_if(is_missing).alias("n_missing"),
        F.count_if(is_unused).alias("n_unused"),
        F.sum(F.when(is_unused, F.col("n_bytes")).otherwise(0)).alias("unused_bytes"),
    )


def plan_purge(store: ObjectStore, calls: DataFrame) -> DataFrame:
    """Dry-run a purge and return each requested object's ``status``: deleted, absent or rejected.

    Names are matched exactly, so prefixes and wildcards match nothing. The store is not modified.
    """
    call_counts = (
        _deduplicate_calls(calls)
        .groupBy(*OBJECT_KEY)
        .agg(F.count("*").alias("n_calls"))
    )
    status = (
        F.when(~is_valid_object(), "rejected")
        .when(F.col("n_bytes").isNull(), "absent")
        .otherwise("deleted")
    )
    return call_counts.join(store.stat(calls), list(OBJECT_KEY), "left").select(
        *OBJECT_KEY,
        "n_calls",
        status.alias("status"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes_freed"),
    )


def purge(
    store: ScratchStore, calls: DataFrame, status_table: StoredTable
) -> DataFrame:
    """Delete the requested objects and return their statuses.

    The plan is saved first, under a load ID derived from a hash of the calls. When rerun with the
    same calls, an interrupted purge resumes from that plan and a completed one only returns it.
    """
    fingerprint = F.format_string(
        "purge-%d-%x", F.count("*"), F.bit_xor(F.xxhash64("*"))
    )
    (purge_id,) = _deduplicate_calls(calls).select(fingerprint).first()
    if purge_id not in status_table.loads():
        status_table.append(plan_purge(store, calls), purge_id)
    plan_df = status_table.read_loads(purge_id)
    if purge_id not in status_table.notes():
        store.delete(plan_df.filter(F.col("status") == "deleted"))
        status_table.note({purge_id: "finished"})
    return plan_df


def run_lifecycle(
    store: ScratchStore, uploads: DataFrame, delete_calls: DataFrame, folder: str
) -> DataFrame:
    """Run the full object lifecycle, verifying each step against the store.

    Creates buckets, uploads objects, downloads them to verify checksums, purges, and removes empty
    buckets. Saves the ``uploads`` and ``deletes`` status tables in ``folder`` and returns one row
    of counts per bucket.
    """
    spark = store.spark
    store.create_buckets(uploads.filter(is_valid_upload()))
    written = upload_objects(store, uploads)
    upload_report = StoredTable(spark, folder, "uploads")
    downloaded, stored, _ = run_concurrently(
        spark,
        lambda: _verify_checksums(store, written),
        lambda: _verify_listing(store, written, "left_anti", "was not stored"),
        lambda: upload_report.replace(get_upload_statuses(uploads, written)),
    )

    purge_statuses = purge(store, delete_calls, StoredTable(spark, folder, "deletes"))
    deleted = purge_statuses.filter(F.col("status") == "deleted")
    remaining = _verify_listing(store, deleted, "left_semi", "was not deleted")
    buckets = store.remove_empty_buckets()

    metrics = {
        "n_stored": stored.select("bucket_name", F.lit(1)),
        "n_bytes": downloaded.select("bucket_name", "n_bytes"),
        "n_deleted": deleted.select("bucket_name", F.lit(1)),
        "n_left": remaining.select("bucket_name", F.lit(1)),
    }
    metrics_df = buckets
    for name, df in metrics.items():
        metrics_df = metrics_df.unionByName(
            df.toDF("bucket_name", name), allowMissingColumns=True
        )
    return metrics_df.groupBy("bucket_name").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics],
        F.bool_or("removed").alias("bucket_removed"),
    )


def _verify_checksums(store: ObjectStore, written: DataFrame) -> DataFrame:
    """Verify each written object against its upload's checksum; return the sizes and checksums."""
    key_cols = list(OBJECT_KEY)
    downloaded = materialize(
        store.download(written).select(*key_cols, "n_bytes", _payload_checksum()),
        "digests",
    )
    _require_empty(
        written.join(downloaded, [*key_cols, "sha256_hex"], "left_anti"), "was altered"
    )
    return downloaded


def _verify_listing(
    store: ObjectStore, objects: DataFrame, join_type: str, reason: str
) -> DataFrame:
    """Return the store's listing, raising if joining ``objects`` to it produces any rows."""
    listing = store.list_objects()
    _require_empty(objects.join(listing, list(OBJECT_KEY), join_type), reason)
    return listing


def _require_empty(objects: DataFrame, reason: str) -> None:
    example_path = objects.select(F.min(object_path())).first()[0]
    if example_path is not None:
        raise StoreMismatchError(f"The object {example_path} {reason}.")


def _payload_checksum() -> Column:
    return F.sha2("payload", 256).alias("sha256_hex")


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.select("call_id", *OBJECT_KEY).distinct()


def _join_call_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    joined_df = salted_join(_deduplicate_calls(calls), results, OBJECT_KEY, ["call_id"])
    return joined_df.withColumn("found", F.col("n_bytes").isNotNull())
