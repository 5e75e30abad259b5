"""A scratch object store that this application creates and can therefore safely delete from."""

from collections.abc import Iterator

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.object_names import OBJECT_KEY, is_valid_object
from corpusmill.sources.object_store import (
    OBJECT_SCHEMA,
    ObjectStore,
    repartition_requests,
)
from corpusmill.sources.object_tasks import ORIGINAL_NAME_SUFFIX, StoreConnection
from corpusmill.workspace import materialize, new_work_folder


class ScratchStore(ObjectStore):
    """A new, empty object store in a work directory.

    The library only deletes data it created in the same run, so only this store supports deletion,
    and only of objects found in its own listing. For other stores, ``plans.storage.plan_purge``
    lists the objects to delete, for use with that store's own retention tools.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_work_folder(spark, "store"))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the objects in ``keys_df``, listing only the directories that it references."""
        keys_df = keys_df.select(*OBJECT_KEY).filter(is_valid_object())
        directories_df = keys_df.withColumn(
            "object_name", F.regexp_extract("object_name", "(?s)^.*/", 0)
        )
        buckets_df = keys_df.select("bucket_name", F.lit(None))
        locations_df = repartition_requests(directories_df.union(buckets_df).distinct())
        listing_df = self._each(locations_df, _list_location, OBJECT_SCHEMA).select(
            *OBJECT_KEY
        )
        matched_df = listing_df.join(keys_df, list(OBJECT_KEY), "left_semi")
        self._each(
            repartition_requests(matched_df), _remove_object, OBJECT_SCHEMA
        ).count()

    def remove_empty_buckets(self) -> DataFrame:
        """Delete empty buckets and return one row per bucket with a ``removed`` flag."""
        buckets_df = repartition_requests(materialize(self.list_buckets(), "buckets"))
        schema = "bucket_name string, removed boolean"
        return materialize(
            self._each(buckets_df, _remove_bucket_if_empty, schema), "buckets"
        )


def _list_location(
    store: StoreConnection, bucket_name: str, object_name: str | None
) -> Iterator[dict]:
    """List a directory's files, or the bucket's fallback objects if ``object_name`` is None."""
    if object_name is None:
        return store.set_aside(bucket_name)
    return store.files_in(bucket_name, object_name)


def _remove_object(
    store: StoreConnection, bucket_name: str, object_name: str
) -> list[dict]:
    info = store.info(bucket_name, object_name)
    if info.is_file:
        store.system.delete_file(info.path)
        if info.path != store.path(bucket_name, object_name):
            store.system.delete_file(info.path + ORIGINAL_NAME_SUFFIX)
    return []


def _remove_bucket_if_empty(store: StoreConnection, bucket_name: str) -> list[dict]:
    is_empty = not store.holds_object(bucket_name)
    if is_empty and store.info(bucket_name).type == FileType.Directory:
        store.system.delete_dir(store.path(bucket_name))
    return [{"bucket_name": bucket_name, "removed": is_empty}]
