"""Last-write-wins resolution of late, duplicate and out-of-order text edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUT, DELETE = "put", "delete"
VERSION_COLUMNS = ("changed_at", "update_id")


def is_put() -> Column:
    """Return whether an update is a put, which carries a complete new version of its text."""
    return F.col("change_type") == PUT


def get_unknown_edits(updates: DataFrame) -> DataFrame:
    """Return updates that are neither a put nor a delete, deduplicated by ``update_id``."""
    return updates.filter(~_is_known_change_type()).dropDuplicates(["update_id"])


def get_latest_edits(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest put or delete per key, ordered by ``changed_at`` and then ``update_id``."""
    payload = F.struct(*[name for name in updates.columns if name != key])
    return (
        updates.filter(_is_known_change_type())
        .groupBy(key)
        .agg(F.max_by(payload, F.struct(*VERSION_COLUMNS)).alias("_edit"))
        .select(key, "_edit.*")
    )


def drop_stale_edits(edits: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Drop edits older than their key's entry in ``versions``. Edits with no entry are kept."""
    known_versions = versions.select(key, F.struct(*VERSION_COLUMNS).alias("_known"))
    is_current = F.coalesce(F.struct(*VERSION_COLUMNS) >= F.col("_known"), F.lit(True))
    return edits.join(known_versions, key, "left").filter(is_current).drop("_known")


def _is_known_change_type() -> Column:
    return F.coalesce(F.col("change_type").isin(PUT, DELETE), F.lit(False))
