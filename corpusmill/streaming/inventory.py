"""A live inventory of the object store, maintained from its upload and delete events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.object_names import OBJECT_KEY, is_valid_object
from corpusmill.operators.object_log import (
    filter_calls_by_type,
    is_valid_upload,
    payload_size,
)
from corpusmill.sources.stored_table import DELETED_COLUMN, StoredTable
from corpusmill.streaming.runner import StreamOutput


def keep_inventory(
    uploads: DataFrame, calls: DataFrame, output: StreamOutput
) -> StoredTable:
    """Maintain the ``inventory`` table with the latest upload of every live object.

    The state per object is only its latest upload and latest delete. Both are max aggregates, so
    duplicates and arrival order have no effect, and a late upload cannot undo a newer delete.
    """
    upload = F.struct("uploaded_at", "upload_id", payload_size())
    uploads_df = uploads.filter(is_valid_upload()).select(
        *OBJECT_KEY, upload.alias("upload")
    )
    deletes_df = filter_calls_by_type(calls, "delete").filter(is_valid_object())
    latest_df = (
        uploads_df.unionByName(
            deletes_df.select(*OBJECT_KEY, "called_at"), allowMissingColumns=True
        )
        .groupBy(*OBJECT_KEY)
        .agg(F.max("upload").alias("upload"), F.max("called_at").alias("deleted_at"))
    )
    is_deleted = F.coalesce(
        F.col("deleted_at") >= F.col("upload.uploaded_at"), F.col("upload").isNull()
    )
    changes_df = latest_df.select(
        *OBJECT_KEY,
        "upload.upload_id",
        "upload.uploaded_at",
        "upload.n_bytes",
        is_deleted.alias(DELETED_COLUMN),
    )
    return output.upsert("inventory", changes_df, OBJECT_KEY)
