"""Metrics for evaluating cleaning steps, vocabulary sizes and sequence lengths.

Functions that take a ``key_col`` treat rows with the same key as duplicates and count them once.
Texts are measured before deduplication, so only a few numbers per text are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.markup import strip_html
from corpusmill.functions.sequences import count_unknown
from corpusmill.functions.text import (
    RESERVED_TOKENS,
    count_words,
    plain_words,
    split_words,
)
from corpusmill.operators.splitting import TRAIN, VAL
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.operators.word_counts import get_top_words
from corpusmill.operators.word_lists import StopWords
from corpusmill.workspace import materialize

_N_SPECIAL_TOKENS = 2


def compute_cleaning_loss(
    df: DataFrame,
    key_col: str,
    text_col: str,
    lang_col: str,
    group_col: str,
    stop_words: StopWords,
) -> DataFrame:
    """Count, per group, the words left after each cleaning stage and the texts that end up empty."""
    n_raw = count_words(split_words(text_col))
    n_stripped = count_words(split_words("_unmarked"))
    stripped_df = df.withColumns({"_n_raw": n_raw, "_unmarked": strip_html(text_col)})
    had_markup = F.col("_unmarked") != F.col(text_col)
    tokenized_df = stripped_df.withColumn("_words", plain_words("_unmarked"))
    filtered_df = stop_words.remove(
        tokenized_df.withColumn("_n_cut", count_words("_words")),
        "_words",
        lang_col,
        True,
    )
    stage_counts = {
        "words_raw": F.col("_n_raw"),
        "words_unmarked": F.when(had_markup, n_stripped).otherwise(F.col("_n_raw")),
        "words_cut": F.col("_n_cut"),
        "words_kept": count_words("_words"),
    }
    per_text_df = filtered_df.select(
        key_col, group_col, *[count.alias(name) for name, count in stage_counts.items()]
    )
    return (
        per_text_df.distinct()
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_texts"),
            *[F.sum(name).alias(name) for name in stage_counts],
            F.count_if(F.col("words_kept") == 0).alias("n_empty"),
        )
    )


def compute_oov_rate(
    df: DataFrame, text_col: str, group_col: str, tokenizer: Tokenizer
) -> DataFrame:
    """Return the token count, out-of-vocabulary (OOV) count and OOV rate for each group."""
    encoded_df = tokenizer.encode(df, text_col, "_ids")
    per_text_df = encoded_df.select(
        group_col,
        count_words("_ids").alias("n_tokens"),
        F.coalesce(count_unknown("_ids"), F.lit(0)).alias("n_unknown"),
    )
    return per_text_df.groupBy(group_col).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_unknown").alias("n_unknown"),
        F.try_divide(F.sum("n_unknown"), F.sum("n_tokens")).alias("unknown_share"),
    )


def compute_vocabulary_coverage(
    df: DataFrame, words: Column, vocab_sizes: Sequence[int]
) -> DataFrame:
    """Compute token coverage of the train and validation splits for each vocabulary size.

    ``df`` must have a ``split`` column. Words are counted once for all sizes, and only those that
    fit in the largest vocabulary are ranked.
    """
    splits = (TRAIN, VAL)
    occurrences_df = df.filter(F.col("split").isin(*splits)).select(
        "split", F.explode(words).alias("word")
    )
    split_counts = [
        F.count_if(F.col("split") == split).alias(split) for split in splits
    ]
    counts_df = materialize(
        occurrences_df.groupBy("word").agg(*split_counts), "word-counts"
    )

    train_words_df = counts_df.filter(F.col(TRAIN) > 0).withColumn(
        "n_occurrences", F.col(TRAIN)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_occurrences"), "word"))
    top_words_df = get_top_words(train_words_df, max(vocab_sizes))
    ranked_df = top_words_df.select(
        *splits, (rank + len(RESERVED_TOKENS)).alias("smallest_size")
    )

    def sum_tokens(split: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(split))), F.lit(0))

    def build_report_row(split: str, size: int) -> Column:
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(size).alias("vocab_size"),
            sum_tokens(split, F.col("smallest_size").isNull()).alias("n_tokens"),
            sum_tokens(split, F.col("smallest_size") <= size).alias("n_covered"),
        )

    report_rows = F.array(
        *[build_report_row(split, size) for split in splits for size in vocab_sizes]
    )
    return (
        counts_df.unionByName(ranked_df, allowMissingColumns=True)
        .select(report_rows.alias("lines"))
        .select(F.inline("lines"))
        .withColumn("coverage", F.try_divide("n_covered", "n_tokens"))
    )


def compute_text_lengths(
    df: DataFrame, text_cols: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and ``n_words`` per ``side`` in ``text_cols``. Null text gives null."""
    side_lengths = [
        F.struct(
            F.lit(side).alias("side"),
            F.array_size(plain_words(text_col)).alias("n_words"),
        )
        for side, text_col in text_cols.items()
    ]
    return df.select(*keep_cols, F.inline(F.array(*side_lengths)))


def compute_padding_stats(
    lengths_df: DataFrame, group_col: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Compute truncation and padding per group and side from ``compute_text_lengths`` output."""
    max_length = F.coalesce(
        *[F.when(F.col("side") == side, n) for side, n in max_lengths.items()]
    )
    excess = F.coalesce("n_words", F.lit(0)) + _N_SPECIAL_TOKENS - max_length
    n_padding = F.sum(F.greatest(-excess, F.lit(0)))
    return lengths_df.groupBy(group_col, "side").agg(
        F.count("*").alias("n_texts"),
        F.count_if(excess > 0).alias("n_cut"),
        F.sum(F.greatest(excess, F.lit(0))).alias("n_lost"),
        n_padding.alias("n_padding"),
        (n_padding / F.sum(max_length)).alias("padding_share"),
    )


def compute_length_quantiles(
    lengths_df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank length percentiles per group and side from ``compute_text_lengths`` output.

    Texts are first aggregated into a length histogram, which is smaller than per-task quantile
    sketches, is merged in parallel, and gives exact results.
    """
    histogram_df = (
        lengths_df.dropna(subset="n_words")
        .groupBy(group_col, "side", "n_words")
        .count()
    )
    window = Window.partitionBy(group_col, "side")
    return (
        histogram_df.withColumn(
            "_no_longer", F.sum("count").over(window.orderBy("n_words"))
        )
        .withColumn("n_texts", F.sum("count").over(window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("_no_longer") * 100 >= F.col("n_texts") * F.col("pct"))
        .groupBy(group_col, "side", "pct", "n_texts")
        .agg(F.min("n_words").alias("n_words"))
    )
