"""Merge updates into a stored corpus or saved splits.

Updates may be late, duplicated or out of order, within one merge or across merges. Only changed
rows are written, and an interrupted merge can be completed by rerunning it.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.edits import (
    VERSION_COLUMNS,
    is_put,
    get_latest_edits,
    drop_stale_edits,
    get_unknown_edits,
)
from corpusmill.operators.splitting import TEST, split_rows
from corpusmill.plans.prepare import recipe
from corpusmill.session import run_concurrently
from corpusmill.settings import Settings
from corpusmill.sources.corpus import conform_to_schema
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import DELETED_COLUMN, StoredTable
from corpusmill.workspace import materialize

IGNORED_UPDATES_TABLE = "ignored_updates"

_log = logging.getLogger(__name__)


def store_corpus(texts: DataFrame, folder: str, key: str = "text_id") -> StoredTable:
    """Deduplicate texts by ``key`` and save them as the initial ``texts`` table in ``folder``."""
    corpus = StoredTable(texts.sparkSession, folder, "texts")
    initial_df = texts.dropDuplicates([key]).withColumn(
        "update_id", F.lit(None).cast("bigint")
    )
    corpus.replace(initial_df, {"save_id": uuid.uuid4().hex, "key": key})
    return corpus


def merge_into_corpus(updates: DataFrame, folder: str) -> StoredTable:
    """Atomically merge updates into the corpus saved by ``store_corpus``.

    Updates of an unknown type are recorded in the ``ignored_updates`` table in the same folder.
    """
    corpus = StoredTable(updates.sparkSession, folder, "texts")
    schema = corpus.read().schema
    metadata = corpus.notes()
    edits = _accept_latest_updates(
        updates, metadata["key"], folder, metadata["save_id"]
    )
    corpus.upsert(_conform_updates(schema, edits), [metadata["key"]])
    return corpus


def merge_into_splits(updates: DataFrame, settings: Settings) -> SplitsFolder:
    """Merge updates into the saved splits, applying the saved cleaner without refitting it.

    A text's split is derived from its key, so an update never changes it. Test rows stay raw.
    """
    spark = updates.sparkSession
    key = settings.columns.key
    splits_folder = SplitsFolder(spark, settings.folders.clean_data)
    save_id = splits_folder.save_id()
    if not splits_folder.holds(recipe(settings)):
        raise ValueError(
            f"The splits in {splits_folder.folder} were prepared with other settings."
        )
    if settings.cleaning.rebalance or settings.split.stratify:
        raise ValueError(
            "Edits would upset the labels' exact shares; prepare the splits anew."
        )
    if settings.columns.group:
        raise ValueError(
            "An edit could move a text to another group; prepare the splits anew."
        )
    cleaner = Cleaner.load(spark, settings.folders)
    raw_schema = splits_folder.table(TEST).read().schema
    edits = _conform_updates(
        raw_schema, _accept_latest_updates(updates, key, splits_folder.folder, save_id)
    )
    upsert_tasks = [
        partial(
            splits_folder.table(name).upsert,
            df if name == TEST else cleaner.transform(df),
            [key],
        )
        for name, df in split_rows(edits, key, settings.split).items()
    ]
    run_concurrently(spark, *upsert_tasks)
    return splits_folder


def _accept_latest_updates(
    updates: DataFrame, key: str, folder: str, save_id: str
) -> DataFrame:
    """Return the latest non-stale update per key and record its version under ``save_id``.

    An update matching the recorded version is accepted again, because the previous merge may have
    failed after recording the version but before applying the update.
    """
    spark = updates.sparkSession
    version_table = StoredTable(spark, folder, "edit_versions", save_id)
    ignored_table = StoredTable(spark, folder, IGNORED_UPDATES_TABLE)
    edits = get_latest_edits(updates, key)
    if version_table.exists():
        edits = drop_stale_edits(edits, version_table.read(), key)
    edits = materialize(edits, "edits")
    run_concurrently(
        spark,
        lambda: version_table.upsert(edits.select(key, *VERSION_COLUMNS), [key]),
        lambda: ignored_table.upsert(get_unknown_edits(updates), ["update_id"]),
    )
    _log.info("Updates of unknown type, if any, are listed in %s", ignored_table.folder)
    return edits


def _conform_updates(schema: StructType, edits: DataFrame) -> DataFrame:
    """Conform updates to ``schema`` and add a delete flag. Missing columns are set to null."""
    return conform_to_schema(edits, schema, (~is_put()).alias(DELETED_COLUMN))
