"""Manifest-driven file transfers between a folder and an object store.

A manifest has a ``bucket_name``, an ``object_name`` and a ``file_path`` relative to the folder.
It may contain duplicate rows, but must not map two different sources to one target. Tasks stream
the contents in chunks, so only names are shuffled and file size is unlimited. Each file is staged
in the target's ``_drafts`` folder and renamed to its final path only once it is complete.

The result is a materialized table of the distinct manifest rows, with ``n_bytes`` and an
``action``: ``added``, ``updated``, ``unchanged`` if the target had the same bytes, ``missing`` if
the source does not exist, or ``refused`` for an invalid name. A file with a valid name that the
target file system cannot represent is stored in its ``_aside`` folder; see ``object_tasks``.
"""

from collections.abc import Iterator
from functools import partial
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.object_names import (
    OBJECT_KEY,
    is_valid_object,
    is_valid_path,
    object_path,
)
from corpusmill.sources import files
from corpusmill.sources.object_store import (
    ObjectStore,
    execute_requests,
    repartition_requests,
)
from corpusmill.sources.object_tasks import Action, StoreConnection
from corpusmill.workspace import materialize

_TRANSFER_SCHEMA = (
    "bucket_name string, object_name string, file_path string, source string, target string,"
    " n_bytes bigint, action string"
)


def upload_files(store: ObjectStore, manifest_df: DataFrame, folder: str) -> DataFrame:
    """Upload the files in the manifest from ``folder``, creating buckets as needed."""
    roots = files.qualified(store.spark, folder), store.root
    return _transfer_files(manifest_df, roots, F.col("file_path"), object_path())


def download_files(
    store: ObjectStore, manifest_df: DataFrame, folder: str
) -> DataFrame:
    """Download the objects in the manifest to ``folder``, creating subfolders as needed."""
    roots = store.root, files.qualified(store.spark, folder)
    return _transfer_files(manifest_df, roots, object_path(), F.col("file_path"))


def _transfer_files(
    manifest_df: DataFrame, roots: tuple[str, str], source: Column, target: Column
) -> DataFrame:
    """Compare all files before copying any, so that a task retry cannot report a wrong action."""

    def run_action(transfers_df: DataFrame, action: Action) -> DataFrame:
        results_df = execute_requests(
            repartition_requests(transfers_df),
            partial(_TransferConnection, *roots),
            action,
            _TRANSFER_SCHEMA,
        )
        return materialize(results_df, "transfers")

    is_valid = is_valid_object() & is_valid_path("file_path")
    path_columns = {
        "source": F.when(is_valid, source),
        "target": F.when(is_valid, target),
    }
    requests_df = (
        manifest_df.select(*OBJECT_KEY, "file_path")
        .distinct()
        .withColumns(path_columns)
    )
    plan_df = run_action(requests_df, _TransferConnection.compare)
    needs_copy = F.col("action").isin("added", "updated")
    copied_df = run_action(plan_df.filter(needs_copy), _TransferConnection.copy)
    return copied_df.union(plan_df.filter(~needs_copy)).drop(*path_columns)


class _TransferConnection:
    """Per-task connections to the source and target of a transfer."""

    def __init__(self, source_root: str, target_root: str) -> None:
        self._from = StoreConnection(source_root)
        self._to = StoreConnection(target_root)

    def run(
        self, action: Action, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Apply an action to each row, concurrently if the source or target is remote."""

        def apply_action(_: StoreConnection, **row: object) -> list[dict]:
            return [row | action(self, row["source"], row["target"])]

        slower_connection = self._to if self._from.is_mounted else self._from
        return slower_connection.run(apply_action, batches, schema)

    def compare(self, source: str | None, target: str | None) -> dict:
        """Determine the transfer action for a file. Contents are read only if the sizes match."""
        if source is None:
            return {"action": "refused"}
        source_info = self._from.info(source)
        target_info = self._to.info(target)
        if not source_info.is_file:
            return {"action": "missing"}
        if not target_info.is_file:
            return {"n_bytes": source_info.size, "action": "added"}
        is_identical = source_info.size == target_info.size and all(
            map(eq, self._from.read(source), self._to.read(target))
        )
        return {
            "n_bytes": source_info.size,
            "action": "unchanged" if is_identical else "updated",
        }

    def copy(self, source: str, target: str) -> dict:
        """Copy one file atomically."""
        n_bytes = self._from.info(source).size
        if n_bytes is None:
            return {"n_bytes": None, "action": "missing"}
        self._to.write(target, self._from.read(source), n_bytes)
        return {"n_bytes": n_bytes}
