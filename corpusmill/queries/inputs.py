"""Shared inputs and setup helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.operators.cleaner import Cleaner, CleaningResources
from corpusmill.operators.splitting import Splits, split_rows
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.plans.storage import upload_objects
from corpusmill.settings import (
    ColumnSettings,
    OutputPaths,
    RawDataSettings,
    Settings,
    WordTablePaths,
)
from corpusmill.sources.scratch_store import ScratchStore
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.tables import read_deduplicated, read_table, table_path
from corpusmill.workspace import new_work_folder

PAIR_TEXT_COLUMNS = {"input": "input_text", "target": "target_text"}


def build_corpus_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Build default settings for preparing ``raw_texts`` in a new work folder."""
    return Settings(
        raw_data=RawDataSettings(table_path(data_dir, "raw_texts")),
        folders=OutputPaths(new_work_folder(spark, "corpus")),
        word_tables=WordTablePaths(stop_words=table_path(data_dir, "stop_words")),
    )


def build_pair_settings(
    spark: SparkSession, data_dir: str, table: str = "text_pairs"
) -> Settings:
    """Build default settings for preparing a table of pairs, split by thread, in a new work folder."""
    return Settings(
        raw_data=RawDataSettings(
            table_path(data_dir, table), schema=schemas.TABLES[table]
        ),
        folders=OutputPaths(new_work_folder(spark, "pairs")),
        word_tables=WordTablePaths(stop_words=table_path(data_dir, "stop_words")),
        columns=ColumnSettings(key="pair_id", text="input_text", group="thread_id"),
    )


def read_raw_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Read the deduplicated raw texts and split them into train, val and test by ``text_id``."""
    return split_rows(read_deduplicated(spark, data_dir, "raw_texts"), "text_id")


def fit_and_reload_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Fit the default cleaner on the train split, save it and return the reloaded copy."""
    output_paths = OutputPaths(new_work_folder(spark, "cleaner"))
    resources = CleaningResources(stop_words=read_table(spark, data_dir, "stop_words"))
    Cleaner.fit(read_raw_splits(spark, data_dir).train, resources).save(
        spark, output_paths
    )
    return Cleaner.load(spark, output_paths)


def fit_pair_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Fit the default tokenizer on the input and target texts of the deduplicated pairs."""
    return Tokenizer.fit(
        read_deduplicated(spark, data_dir, "text_pairs"),
        list(PAIR_TEXT_COLUMNS.values()),
    )


def fit_and_reload_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Fit a tokenizer with ``fit_pair_tokenizer``, save it and return the reloaded copy."""
    work_dir = new_work_folder(spark, "vectorizer")
    fit_pair_tokenizer(spark, data_dir).save(work_dir)
    return Tokenizer.load(spark, work_dir)


def create_populated_store(spark: SparkSession, data_dir: str) -> ScratchStore:
    """Create a scratch store populated with the latest valid upload of each object."""
    store = ScratchStore(spark)
    upload_objects(store, read_table(spark, data_dir, "uploads"))
    return store


def save(df: DataFrame, folder_label: str) -> DataFrame:
    """Write a DataFrame to a stored table in a new work folder and read it back."""
    table = StoredTable(df.sparkSession, new_work_folder(df.sparkSession, folder_label))
    table.replace(df)
    return table.read()
