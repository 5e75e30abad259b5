"""Prepare and save train, validation and test splits from a raw corpus."""

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.operators.balancing import rebalance
from corpusmill.operators.cleaner import Cleaner, CleaningResources
from corpusmill.operators.splitting import (
    Splits,
    require_non_null_key,
    split_of,
    with_stratified_split,
)
from corpusmill.operators.word_lists import load_default_stop_words
from corpusmill.settings import Settings
from corpusmill.sources.corpus import read_corpus
from corpusmill.sources.splits import SplitsFolder
from corpusmill.workspace import materialize, tidying_up

SPLIT_COLUMN = "_split"

_log = logging.getLogger(__name__)


def get_or_prepare(
    spark: SparkSession, settings: Settings, force: bool = False, paired: bool = False
) -> Splits:
    """Load the saved splits if they are complete and match the settings; otherwise prepare them.

    Changes to the raw data are not detected. Pass ``force`` to rebuild the splits after a change.
    """
    splits_folder = SplitsFolder(spark, settings.folders.clean_data)
    if force or not splits_folder.holds(recipe(settings, paired)):
        return prepare(read_raw_data(spark, settings), settings, paired)
    _log.info("Reusing the splits in %s", splits_folder.folder)
    return splits_folder.load()


def prepare_splits(spark: SparkSession, settings: Settings) -> Splits:
    """Read the configured raw corpus and run ``prepare`` on it."""
    return prepare(read_raw_data(spark, settings), settings)


def prepare(corpus: DataFrame, settings: Settings, paired: bool = False) -> Splits:
    """Split, fit the cleaner on train, clean train and val, and save the splits and the cleaner.

    Splitting happens first to prevent data leakage from val or test. The test split is saved raw
    so that a trained model can be evaluated end to end, including cleaning. The texts are scanned
    once. If ``paired`` is set, the target text is also cleaned and labels are optional. Returns
    the saved splits.
    """
    spark = corpus.sparkSession
    columns = settings.columns
    steps = settings.cleaning
    if paired and columns.label not in corpus.columns:
        steps = replace(steps, encode_labels=False, one_hot=False)
    resources = read_word_tables(spark, settings)
    splits_folder = SplitsFolder(spark, settings.folders.clean_data)
    with tidying_up(spark):
        _log.info("Fitting the cleaner on train")
        df = assign_splits(corpus, settings)
        cleaner, splits = Cleaner.fit_splits(
            df, SPLIT_COLUMN, resources, steps, columns, paired
        )
        if steps.rebalance:
            seed = settings.split.seed
            train = rebalance(
                splits.train, columns.key, columns.label, steps.rebalance, seed
            )
            splits = splits._replace(train=train)

        _log.info("Saving the splits in %s", splits_folder.folder)
        splits_folder.save(
            splits,
            recipe(settings, paired),
            lambda: cleaner.save(spark, settings.folders),
        )
    return splits_folder.load()


def read_raw_data(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the configured raw corpus with its declared schema."""
    raw_settings = settings.raw_data
    return read_corpus(
        spark,
        raw_settings.path,
        raw_settings.file_format,
        raw_settings.schema,
        settings.columns,
    )


def assign_splits(corpus: DataFrame, settings: Settings) -> DataFrame:
    """Add each row's split as ``SPLIT_COLUMN``, deduplicating the corpus if configured."""
    columns = settings.columns
    raw_settings = settings.raw_data
    # Plain-text lines are keyed by a hash, which can collide, so also deduplicate on the text.
    dedup_keys = [
        columns.key,
        *([columns.text] if raw_settings.file_format == "text" else []),
    ]
    if settings.split.stratify:
        stratified_df = corpus.dropDuplicates(dedup_keys).join(
            _assign_stratified_splits(corpus, settings), columns.key
        )
        return stratified_df.select(*corpus.columns, SPLIT_COLUMN)
    df = corpus.withColumn(SPLIT_COLUMN, split_of(columns.split_key, settings.split))
    # Including the split in the deduplication keys lets Spark push split filters below the shuffle.
    return (
        df.dropDuplicates([*dedup_keys, SPLIT_COLUMN])
        if raw_settings.drop_repeats
        else df
    )


def read_word_tables(spark: SparkSession, settings: Settings) -> CleaningResources:
    """Read the configured word tables that the cleaning steps need, with default stop words."""
    tables = {}
    for name in settings.cleaning.word_tables():
        if path := getattr(settings.word_tables, name):
            tables[name] = read_corpus(spark, path, schema=schemas.TABLES[name])
        elif name == "stop_words":
            tables[name] = load_default_stop_words(spark)
    return CleaningResources(**tables)


def recipe(settings: Settings, paired: bool = False) -> dict:
    """Return the settings that determine the contents of the splits."""
    sections = ("raw_data", "word_tables", "columns", "split", "cleaning")
    config = {name: asdict(getattr(settings, name)) for name in sections}
    return config | {"paired": True} if paired else config


def _assign_stratified_splits(corpus: DataFrame, settings: Settings) -> DataFrame:
    """Assign a stratified split to each key, reading only the key and label columns."""
    key = settings.columns.key
    label = settings.columns.label
    labels = corpus.select(require_non_null_key(key).alias(key), label)
    labels = materialize(labels.dropDuplicates([key]), "labels")
    assignments = with_stratified_split(labels, key, label, settings.split)
    return materialize(
        assignments.select(key, assignments["split"].alias(SPLIT_COLUMN)), "splits"
    )
