"""Refit the pipeline on an updated corpus and map old IDs to new ones for existing models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.ordering import add_row_number
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.plans.datasets import corpus_to_batches
from corpusmill.settings import OutputPaths, Settings
from corpusmill.sources.stored_table import StoredTable

ID_MAP_TABLE = "id_map"


def refit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Rerun ``corpus_to_batches`` with forced cleaning and save the ``id_map`` report.

    The report has a row for each ``frequent`` word, ``label`` and ``token`` in either fit, with
    ``kind``, ``entry``, ``old_id``, ``new_id`` and a ``status`` of same, moved, added or removed.
    The old IDs are snapshotted first, so retrying an interrupted refit still maps from the
    original IDs.
    """
    snapshot = StoredTable(spark, settings.folders.reports, "ids_before_refit")
    if not snapshot.notes().get("pending"):
        snapshot.replace(
            _load_saved_ids(spark, settings.folders, "old_id"), {"pending": True}
        )
    corpus_to_batches(spark, settings, force=True)

    old_id, new_id = F.col("old_id"), F.col("new_id")
    status = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id == new_id, "same")
        .otherwise("moved")
    )
    new_ids_df = _load_saved_ids(spark, settings.folders, "new_id")
    id_map = StoredTable(spark, settings.folders.reports, ID_MAP_TABLE)
    joined_df = snapshot.read().join(new_ids_df, ["kind", "entry"], "full")
    id_map.replace(joined_df.withColumn("status", status))
    snapshot.note({"pending": False})
    return id_map.read()


def _load_saved_ids(
    spark: SparkSession, folders: OutputPaths, output_col: str
) -> DataFrame:
    def select_ids(kind: str, df: DataFrame, entry_col: str, id_col: str) -> DataFrame:
        columns = (
            F.lit(kind),
            F.col(entry_col).cast("string"),
            F.col(id_col).cast("int"),
        )
        return df.select(*columns).toDF("kind", "entry", output_col)

    cleaner = Cleaner.load(spark, folders)
    ids_df = select_ids(
        "token",
        Tokenizer.load(spark, folders.vectorizer).vocabulary,
        "token",
        "token_id",
    )
    ids_df = ids_df.union(
        select_ids("label", cleaner.label_encoder.classes, "label", "label_id")
    )
    if not cleaner.frequent_words:
        return ids_df
    words = cleaner.frequent_words.entries.withColumn("rarity", -F.col("n_occurrences"))
    limit = cleaner.steps.frequent_words
    ranked = add_row_number(words, ["rarity", "word"], "rank", max_rows=limit)
    return ids_df.union(select_ids("frequent", ranked, "word", "rank"))
