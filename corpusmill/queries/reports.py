"""Reports for choosing word lists, vocabulary sizes and sequence lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.markup import strip_html
from corpusmill.functions.text import plain_words
from corpusmill.operators import reports, word_counts
from corpusmill.operators.cleaner import normalize_stop_words
from corpusmill.operators.splitting import TEST, split_of, split_rows
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.operators.word_lists import StopWords
from corpusmill.queries.inputs import PAIR_TEXT_COLUMNS
from corpusmill.settings import TokenizerSettings
from corpusmill.sources.tables import read_deduplicated, read_repartitioned, read_table

CANDIDATE_VOCAB_SIZES = (1_000, 2_000, 5_000, 10_000, 20_000, 50_000)
LENGTH_PERCENTILES = (50, 90, 95, 99)
WORDS_PER_LANGUAGE = 100


def val_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the val split's out-of-vocabulary rate per language, using a vocabulary fitted on train."""
    splits = split_rows(read_repartitioned(spark, data_dir, "documents"), "doc_id")
    tokenizer = Tokenizer.fit(
        splits.train, ["text"], TokenizerSettings(plain_words=True)
    )
    return reports.compute_oov_rate(splits.val, "text", "lang", tokenizer)


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token coverage of the train and val pairs for each candidate vocabulary size."""
    pairs_df = read_table(spark, data_dir, "text_pairs").withColumn(
        "split", split_of("thread_id")
    )
    train_val_df = pairs_df.filter(F.col("split") != TEST).dropDuplicates(["pair_id"])
    words = plain_words(F.concat_ws(" ", *PAIR_TEXT_COLUMNS.values()))
    return reports.compute_vocabulary_coverage(
        train_val_df, words, CANDIDATE_VOCAB_SIZES
    )


def padding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding at the fixed sequence lengths per language and side (input or target)."""
    settings = TokenizerSettings()
    max_lengths = {"input": settings.input_length, "target": settings.target_length}
    pairs_df = read_repartitioned(spark, data_dir, "text_pairs")
    lengths_df = reports.compute_text_lengths(
        pairs_df, PAIR_TEXT_COLUMNS, "pair_id", "lang"
    ).distinct()
    return reports.compute_padding_stats(lengths_df, "lang", max_lengths)


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of text length in words per language and side (input or target)."""
    lengths_df = reports.compute_text_lengths(
        read_repartitioned(spark, data_dir, "text_pairs"), PAIR_TEXT_COLUMNS, "lang"
    )
    return reports.compute_length_quantiles(lengths_df, "lang", LENGTH_PERCENTILES)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words remaining after each cleaning stage and the texts left empty, per site."""
    stop_words_df = normalize_stop_words(read_table(spark, data_dir, "stop_words"))
    texts_df = read_repartitioned(spark, data_dir, "raw_texts")
    return reports.compute_cleaning_loss(
        texts_df, "text_id", "raw_text", "lang", "site", stop_words_df
    )


def frequent_words_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per language, flagging that language's stop words."""
    texts_df = read_deduplicated(spark, data_dir, "raw_texts")
    words = plain_words(strip_html("raw_text"))
    top_words_df = word_counts.get_top_words_by_group(
        texts_df, words, "lang", WORDS_PER_LANGUAGE
    )
    stop_words = StopWords.from_list(read_table(spark, data_dir, "stop_words"))
    return stop_words.flag(top_words_df, "word", "lang", "is_stop_word")


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the corpus, with estimated counts."""
    texts_df = read_repartitioned(spark, data_dir, "raw_texts")
    return word_counts.estimate_frequent_words(texts_df, plain_words("raw_text"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per language and overall."""
    texts_df = read_repartitioned(spark, data_dir, "raw_texts")
    return word_counts.estimate_distinct_words(
        texts_df, plain_words("raw_text"), "lang"
    )
