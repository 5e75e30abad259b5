"""Derive an object store's state from its upload and call logs, without querying the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.object_names import OBJECT_KEY, is_valid_object
from corpusmill.operators.ordering import slice_by_range

UPLOAD_ORDER = ("uploaded_at", "upload_id")

# Tie-break order for events with the same timestamp: uploads, then deletes, then reads.
_UPLOAD, _DELETE, _READ = range(3)


def is_valid_upload() -> Column:
    """Return whether an upload has a payload and valid bucket and object names. Never null."""
    return F.col("payload").isNotNull() & is_valid_object()


def payload_size() -> Column:
    """Return the payload size in bytes as the column ``n_bytes``."""
    return F.octet_length("payload").cast("bigint").alias("n_bytes")


def filter_calls_by_type(calls_df: DataFrame, *call_types: str) -> DataFrame:
    """Return the calls of the given types, including duplicates."""
    return calls_df.filter(F.col("call_type").isin(*call_types))


def get_latest_uploads(uploads_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each object's key and the given columns from its latest valid upload."""
    return (
        uploads_df.filter(is_valid_upload())
        .groupBy(*OBJECT_KEY)
        .agg(F.max_by(F.struct(*columns), F.struct(*UPLOAD_ORDER)).alias("_latest"))
        .select(*OBJECT_KEY, "_latest.*")
    )


def compute_folder_usage(inventory_df: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes per folder, recursively. An empty name is the bucket root."""
    object_name = F.col("object_name")

    def get_folder_at_depth(depth: Column) -> Column:
        prefix = F.call_function("substring_index", object_name, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    folders = F.transform(
        F.sequence(F.lit(0), F.regexp_count(object_name, F.lit("/"))),
        get_folder_at_depth,
    )
    return (
        inventory_df.select(
            "bucket_name", F.explode(folders).alias("folder"), "n_bytes"
        )
        .groupBy("bucket_name", "folder")
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("n_bytes").alias("max_bytes"),
            F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        )
    )


def resolve_read_versions(uploads_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return whether each exists or download call ``found`` its object, and which upload it read.

    Uploads, deletes and reads are unioned into one timeline per object, and each read takes the
    state from the preceding change. This avoids joining reads to versions, and the timeline of a
    hot key is split across tasks.
    """

    def to_events(
        df: DataFrame, time_col: str, event_type: int, id_col: str
    ) -> DataFrame:
        size = payload_size() if event_type == _UPLOAD else F.lit(None).cast("bigint")
        columns = (time_col, F.lit(event_type), id_col, size)
        return df.select(*OBJECT_KEY, *columns).toDF(
            *OBJECT_KEY, "at", "kind", "id", "n_bytes"
        )

    timeline_df = (
        to_events(
            uploads_df.filter(is_valid_upload()), "uploaded_at", _UPLOAD, "upload_id"
        )
        .union(
            to_events(
                filter_calls_by_type(calls_df, "delete"),
                "called_at",
                _DELETE,
                "call_id",
            )
        )
        .union(
            to_events(
                filter_calls_by_type(calls_df, "exists", "download"),
                "called_at",
                _READ,
                "call_id",
            )
        )
        .distinct()
    )
    sliced_df, ordering = slice_by_range(timeline_df, OBJECT_KEY, ["at", "kind", "id"])
    is_read = F.col("kind") == _READ
    with_change_df = ordering.previous(
        sliced_df, F.when(~is_read, F.struct("kind", "id", "n_bytes")), "change"
    )
    is_found = F.col("change.kind").eqNullSafe(_UPLOAD)
    return with_change_df.filter(is_read).select(
        F.col("id").alias("call_id"),
        is_found.alias("found"),
        F.when(is_found, F.col("change.id")).alias("upload_id"),
        F.col("change.n_bytes").alias("n_bytes"),
    )


def reconcile_inventory(inventory_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return every stored or expected object with its ``state``: present, missing or unused."""
    expected_keys_df = (
        expected_df.select(*OBJECT_KEY)
        .dropna()
        .distinct()
        .withColumn("_wanted", F.lit(True))
    )
    state = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("_wanted"), "present")
        .otherwise("unused")
    )
    joined_df = inventory_df.join(expected_keys_df, list(OBJECT_KEY), "full")
    return joined_df.select(*OBJECT_KEY, "n_bytes", state.alias("state"))
