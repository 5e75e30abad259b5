"""Vocabularies, token ids and padded datasets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from corpusmill.functions.sequences import count_unknown, pad, padding_mask
from corpusmill.operators.cleaner import CLEAN_PAIR_COLUMNS
from corpusmill.operators.conversations import reply_pairs
from corpusmill.operators.splitting import TEST, split_of, split_rows
from corpusmill.plans import datasets, training
from corpusmill.plans.prepare import get_or_prepare, read_raw_data
from corpusmill.queries.inputs import (
    PAIR_TEXT_COLUMNS,
    build_pair_settings,
    fit_pair_tokenizer,
    fit_and_reload_tokenizer,
)
from corpusmill.settings import OutputPaths, Settings, TokenizerSettings
from corpusmill.sources.tables import read_deduplicated, read_repartitioned, read_table
from corpusmill.sources.vocabulary_files import load_vocabulary, save_vocabulary
from corpusmill.workspace import materialize, new_work_folder

_EXAMPLE_COLUMNS = ("split", "input_ids", "target_ids", "row_no", "batch_id")
_PLAIN_WORDS_SETTINGS = TokenizerSettings(plain_words=True)


def vocab_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pair vocabulary: reserved tokens, then the most frequent words with their counts."""
    return fit_pair_tokenizer(spark, data_dir).vocabulary


def vocab_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair vocabulary to ``vocab.txt`` and return the file's lines."""
    output_dir = new_work_folder(spark, "vocabulary")
    save_vocabulary(fit_pair_tokenizer(spark, data_dir).vocabulary, output_dir)
    return load_vocabulary(spark, output_dir).toDF("line_no", "token")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw text with the pair vocabulary and count its out-of-vocabulary words."""
    texts = read_repartitioned(spark, data_dir, "raw_texts")
    encoded = fit_pair_tokenizer(spark, data_dir).encode(texts, "raw_text", "token_ids")
    return encoded.select(
        "text_id", "token_ids", count_unknown("token_ids").alias("n_unknown")
    )


def detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each pair's model output from token ids to text."""
    pairs = read_table(spark, data_dir, "text_pairs").select("pair_id", "model_output")
    decoded = fit_pair_tokenizer(spark, data_dir).decode(
        pairs, "model_output", "decoded_text"
    )
    return decoded.select("pair_id", "decoded_text")


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate inputs to 150 ids and targets to 50, with masks that are 0 for padding."""
    tokenizer = fit_pair_tokenizer(spark, data_dir)
    lengths = {
        "input": tokenizer.settings.input_length,
        "target": tokenizer.settings.target_length,
    }
    pairs = read_deduplicated(spark, data_dir, "text_pairs")
    columns = []
    for side, length in lengths.items():
        pairs = tokenizer.encode_framed(pairs, PAIR_TEXT_COLUMNS[side], side, length)
        columns.append(pad(side, length).alias(f"{side}_ids"))
        columns.append(padding_mask(side, length).alias(f"{side}_mask"))
    return pairs.select("pair_id", *columns)


def vectorize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vectorizer and return each pair's input as sparse token counts."""
    tokenizer = fit_pair_tokenizer(spark, data_dir)
    tokenizer.save(new_work_folder(spark, "vectorizer"))
    vectors = tokenizer.vectorize(
        read_deduplicated(spark, data_dir, "text_pairs"), "input_text"
    )
    return vectors.select("pair_id", "token_ids", "token_counts")


def tokenizer_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the pair tokenizer, then encode each document as padded token ids."""
    documents = read_repartitioned(spark, data_dir, "documents")
    encoded = fit_and_reload_tokenizer(spark, data_dir).encode_input(documents, "text")
    return encoded.select("doc_id", "input_ids")


def tokenize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pairs by thread, save padded train and val batches, and return the saved rows."""
    tokenized = _build_thread_datasets(spark, build_pair_settings(spark, data_dir))
    return tokenized.rows().select("pair_id", *_EXAMPLE_COLUMNS)


def pairs_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, tokenize and batch the pairs, and return the saved train and val texts and ids."""
    settings = build_pair_settings(spark, data_dir)
    examples = datasets.pairs_to_batches(spark, settings).rows()
    train, val, _ = get_or_prepare(spark, settings, paired=True)
    return examples.join(train.unionByName(val), "pair_id").select(
        "pair_id", "split", *CLEAN_PAIR_COLUMNS, *_EXAMPLE_COLUMNS[1:]
    )


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save padded train and val batches of user turns and replies, and return the saved rows."""
    turns = read_table(spark, data_dir, "conversations").filter(
        split_of("conv_id") != TEST
    )
    train, val, _ = split_rows(materialize(reply_pairs(turns), "pairs"), "conv_id")
    key_cols = ["conv_id", "turn"]
    paths = OutputPaths(new_work_folder(spark, "replies"))
    tokenized = datasets.tokenize_splits(
        train, val, paths, key_cols, tokenizing=_PLAIN_WORDS_SETTINGS
    )
    return tokenized.rows().select(*key_cols, *_EXAMPLE_COLUMNS)


def sequence_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sequence model on the train batches and return its prediction and loss per val pair."""
    return _train_and_predict(spark, build_pair_settings(spark, data_dir))


def reply_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sequence model on help desk pairs and return its reply and loss per val pair."""
    return _train_and_predict(
        spark, build_pair_settings(spark, data_dir, "reply_pairs")
    )


def _build_thread_datasets(
    spark: SparkSession, settings: Settings
) -> datasets.TokenizedDatasets:
    plain_settings = replace(settings, tokenizer=_PLAIN_WORDS_SETTINGS)
    return datasets.tokenize_pairs(read_raw_data(spark, plain_settings), plain_settings)


def _train_and_predict(spark: SparkSession, settings: Settings) -> DataFrame:
    _build_thread_datasets(spark, settings)
    predictions = training.train_sequence_model(spark, settings.folders)
    return predictions.select("pair_id", "predicted_text", "loss")
