"""Tokenize train and val texts and save them as batches of token ids."""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.sequences import pad
from corpusmill.functions.text import (
    join_words,
    remove_special_tokens,
    split_joined_words,
)
from corpusmill.operators.balancing import with_class_weights
from corpusmill.operators.batching import (
    batch,
    number_rows_by_key,
    number_rows_shuffled,
    unbatch,
)
from corpusmill.operators.cleaner import CLEAN_PAIR_COLUMNS
from corpusmill.operators.shuffling import shuffle_into_shards
from corpusmill.operators.splitting import TEST, TRAIN, VAL, Splits, union_splits
from corpusmill.operators.tokenizer import Tokenizer, tokenize_words
from corpusmill.plans.prepare import SPLIT_COLUMN, get_or_prepare, assign_splits
from corpusmill.session import run_concurrently
from corpusmill.settings import (
    DEFAULT_SEED,
    BatchSettings,
    OutputPaths,
    Settings,
    TokenizerSettings,
)
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.vocabulary_files import save_vocabulary
from corpusmill.workspace import materialize, tidying_up

_log = logging.getLogger(__name__)


class TokenizedDatasets(NamedTuple):
    """A tokenizer and the train and val datasets it encoded, with one row per batch."""

    tokenizer: Tokenizer
    train: DataFrame
    val: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per train or val example, with its ``split`` and ``batch_id``."""
        return union_splits(train=unbatch(self.train), val=unbatch(self.val))


def tokenize_splits(
    train_df: DataFrame,
    val_df: DataFrame,
    output_paths: OutputPaths,
    key_cols: Sequence[str],
    input_text: str = "input_text",
    target_text: str | None = "target_text",
    tokenizing: TokenizerSettings = TokenizerSettings(),
    batching: BatchSettings = BatchSettings(),
) -> TokenizedDatasets:
    """Fit a tokenizer on train, then save it, ``vocab.txt`` and both splits as padded batches.

    The text columns are encoded as ``input_ids`` and ``target_ids``; other columns pass through.
    Train is shuffled and val is sorted by ``key_cols``, which must form a unique key. ``train_df``
    is scanned twice, to fit and to encode, so it should be materialized.
    """
    spark = train_df.sparkSession
    column_specs = [(input_text, "input_ids", tokenizing.input_length)]
    if target_text:
        column_specs.append((target_text, "target_ids", tokenizing.target_length))

    _log.info("Fitting the tokenizer on train")
    tokenizer = Tokenizer.fit(
        train_df, [text_col for text_col, _, _ in column_specs], tokenizing
    )
    fit_id = uuid.uuid4().hex

    def encode(df: DataFrame) -> DataFrame:
        for text_col, ids_col, max_length in column_specs:
            df = tokenizer.encode_framed(df, text_col, ids_col, max_length).drop(
                text_col
            )
        return df

    def write_batches(split: str, df: DataFrame) -> DataFrame:
        df = (
            number_rows_shuffled(df, key_cols, batching)
            if split == TRAIN
            else number_rows_by_key(df, key_cols)
        )
        batches_df = batch(df, batching)
        for _, ids_col, max_length in column_specs:
            batches_df = batches_df.withColumn(
                ids_col, _pad_sequences(ids_col, max_length)
            )
        table = StoredTable(spark, output_paths.datasets, split)
        table.replace(batches_df, {"fit_id": fit_id})
        return table.read()

    _log.info("Saving the batches in %s", output_paths.datasets)
    with tidying_up(spark):
        # Build both plans first; run concurrently, each would collect and index the vocabulary.
        encoded_train_df = encode(train_df)
        encoded_val_df = encode(val_df)
        train_batches_df, val_batches_df, *_ = run_concurrently(
            spark,
            lambda: write_batches(TRAIN, encoded_train_df),
            lambda: write_batches(VAL, encoded_val_df),
            lambda: tokenizer.save(output_paths.vectorizer, fit_id=fit_id),
            lambda: save_vocabulary(tokenizer.vocabulary, output_paths.vocabulary),
        )
    return TokenizedDatasets(tokenizer, train_batches_df, val_batches_df)


def load_datasets(spark: SparkSession, output_paths: OutputPaths) -> TokenizedDatasets:
    """Load the output of ``tokenize_splits``.

    Raises ``ValueError`` if an interrupted run left batches and a tokenizer from different fits.
    """
    train_table, val_table = (
        StoredTable(spark, output_paths.datasets, split) for split in (TRAIN, VAL)
    )
    datasets = TokenizedDatasets(
        Tokenizer.load(spark, output_paths.vectorizer),
        train_table.read(),
        val_table.read(),
    )
    tables = (train_table, val_table, StoredTable(spark, output_paths.vectorizer))
    if len({table.notes().get("fit_id") for table in tables}) > 1:
        raise ValueError(
            f"{output_paths.datasets} and the tokenizer stem from different fits."
        )
    return datasets


def tokenize_pairs(pairs_df: DataFrame, settings: Settings) -> TokenizedDatasets:
    """Assign input/target text pairs to splits and run ``tokenize_splits`` without cleaning.

    The pairs are read, deduplicated and split into words only once. Test is never tokenized.
    """
    columns = settings.columns
    text_cols = (columns.text, columns.target)
    word_exprs = (
        join_words(tokenize_words(text_col, settings.tokenizer)).alias(text_col)
        for text_col in text_cols
    )
    with tidying_up(pairs_df.sparkSession):
        train_val_df = assign_splits(pairs_df, settings).filter(
            F.col(SPLIT_COLUMN) != TEST
        )
        staged_df = materialize(
            train_val_df.select(columns.key, *word_exprs, SPLIT_COLUMN),
            "words",
            by=SPLIT_COLUMN,
        )
        staged_df = staged_df.withColumns(
            {text_col: split_joined_words(text_col) for text_col in text_cols}
        )
        train_df, val_df = (
            staged_df.filter(F.col(SPLIT_COLUMN) == name).drop(SPLIT_COLUMN)
            for name in (TRAIN, VAL)
        )
        stage_settings = settings.tokenizer, settings.batching
        return tokenize_splits(
            train_df,
            val_df,
            settings.folders,
            [columns.key],
            *text_cols,
            *stage_settings,
        )


def pairs_to_batches(
    spark: SparkSession, settings: Settings, force: bool = False
) -> TokenizedDatasets:
    """Clean and tokenize input/target text pairs into batches for a sequence model.

    Both texts get the same cleaning, and share one frequent word list and one vocabulary.
    Previously saved splits are reused unless ``force`` is set.
    """
    train_df, val_df = _align_split_keys(
        get_or_prepare(spark, settings, force, paired=True), settings
    )
    key_cols = settings.train_key
    stage_settings = (settings.tokenizer, settings.batching)
    example_cols = [
        *key_cols,
        *(
            remove_special_tokens(text_col).alias(text_col)
            for text_col in CLEAN_PAIR_COLUMNS
        ),
    ]
    return tokenize_splits(
        train_df.select(example_cols),
        val_df.select(example_cols),
        settings.folders,
        key_cols,
        *CLEAN_PAIR_COLUMNS,
        *stage_settings,
    )


def corpus_to_batches(
    spark: SparkSession, settings: Settings, force: bool = False
) -> TokenizedDatasets:
    """Clean and tokenize a labelled corpus into batches for a classifier.

    Rows with null text or no known label are dropped, and train rows get a ``class_weight``.
    Previously saved splits are reused unless ``force`` is set.
    """
    if not settings.cleaning.encode_labels:
        raise ValueError(
            "Batches for a classifier need the cleaning step encode_labels."
        )
    train_df, val_df = _align_split_keys(
        get_or_prepare(spark, settings, force), settings
    )
    key_cols = settings.train_key

    def select_examples(df: DataFrame) -> DataFrame:
        # n_words is null only for null text, so count-only scans can prune the text column.
        valid_df = df.filter(F.col("n_words").isNotNull() & (F.col("label_id") >= 0))
        return valid_df.select(
            *key_cols, remove_special_tokens("clean_text").alias("text"), "label_id"
        )

    return tokenize_splits(
        with_class_weights(select_examples(train_df), "label_id"),
        select_examples(val_df),
        settings.folders,
        key_cols,
        input_text="text",
        target_text=None,
        tokenizing=settings.tokenizer,
        batching=settings.batching,
    )


def shuffle_train(
    spark: SparkSession, settings: Settings, folder: str, epochs: int
) -> DataFrame:
    """Write the prepared train split as shuffled shards for epochs 1 through ``epochs``."""
    train_df = get_or_prepare(spark, settings).train
    batching = settings.batching
    return write_shuffled_epochs(
        train_df,
        settings.train_key,
        folder,
        range(1, epochs + 1),
        batching.n_shards,
        batching.seed,
    )


def write_shuffled_epochs(
    df: DataFrame,
    key_cols: Sequence[str],
    folder: str,
    epochs: Sequence[int],
    n_shards: int = BatchSettings.n_shards,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the rows once per epoch to ``epoch=<n>/shard=<n>`` in a new folder, and read them back.

    A shard may span multiple files. Reading them in filename order yields rows sorted by ``row_no``.
    """
    sort_cols = ("epoch", "shard", "row_no")
    assignments_df = materialize(
        shuffle_into_shards(df, key_cols, epochs, n_shards, seed), "places"
    )
    sharded_df = df.join(assignments_df, list(key_cols))
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("epoch", "shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _align_split_keys(
    splits: Splits, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return train and val, adding ``copy_no`` to val if oversampling added it to train."""
    if "copy_no" in settings.train_key:
        return splits.train, splits.val.withColumn("copy_no", F.lit(0).cast("bigint"))
    return splits.train, splits.val


def _pad_sequences(sequences_col: str, length: int) -> Column:
    return F.transform(sequences_col, lambda ids: pad(ids, length))
