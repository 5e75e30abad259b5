"""Exact word counts, and approximate counts using fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column
from corpusmill.session import get_parallelism

# Maximum number of candidate words that the final top-k task should have to read.
MAX_CONTENDERS = 2_000_000

_HLL_LG_CONFIG_K = 15
# A frequent-items sketch with k slots overcounts by at most this factor times (occurrences / k).
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 256


def count_occurrences(
    df: DataFrame, words: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_occurrences`` per ``word``. Map-side aggregation avoids skew from hot keys."""
    return (
        df.select(*by, F.explode_outer(words).alias("word"))
        .filter(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(F.count("*").alias("n_occurrences"))
    )


def get_top_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words, breaking ties in code point order.

    Each partition sends its local top words to a single final task, which is too much data on a
    large cluster. In that case, words below the ``limit`` highest distinct counts are filtered out
    first. This is safe because each of those counts belongs to at least one higher-ranked word.
    """
    count = F.col("n_occurrences")
    if get_parallelism(counts_df.sparkSession) * limit > MAX_CONTENDERS:
        top_counts_df = (
            counts_df.select(count).distinct().orderBy(count.desc()).limit(limit)
        )
        counts_df = counts_df.filter(
            count >= top_counts_df.select(F.min(count)).scalar()
        )
    return counts_df.orderBy(count.desc(), "word").limit(limit)


def get_top_words_by_group(
    df: DataFrame, words: Column | str, by: str, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` words with ``word_rank``, ``n_occurrences``, ``n_texts``."""
    # Append each text's distinct words to compute term and document frequency in a single pass.
    exploded_df = df.select(by, as_column(words).alias("_words")).select(
        by,
        F.size("_words").alias("_n"),
        F.posexplode(F.concat("_words", F.array_distinct("_words"))).alias(
            "_position", "word"
        ),
    )
    is_occurrence = F.col("_position") < F.col("_n")
    counts_df = exploded_df.groupBy(by, "word").agg(
        F.count_if(is_occurrence).alias("n_occurrences"),
        F.count_if(~is_occurrence).alias("n_texts"),
    )
    rank = F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc("n_occurrences"), "word")
    )
    ranked_df = counts_df.select(
        by, "word", rank.alias("word_rank"), "n_occurrences", "n_texts"
    )
    return ranked_df.filter(F.col("word_rank") <= limit)


def estimate_frequent_words(
    df: DataFrame,
    words: Column | str,
    min_share: float = 0.001,
    error_share: float = 0.0002,
) -> DataFrame:
    """Use a frequent-items sketch to find words with at least ``min_share`` of all occurrences.

    ``n_estimate`` never undercounts, so there are no false negatives. It overcounts by at most
    ``error_share`` of the exact ``n_total``. Only sketches are shuffled, never words, and they are
    merged in two stages so that no single task has to read them all.
    """
    n_slots = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error_share)
    n_candidates = math.ceil(1 / (min_share - error_share))
    occurrences_df = df.select(
        _merge_group_column(), F.explode(as_column(words)).alias("word")
    )
    sketches_df = occurrences_df.groupBy("_merge").agg(
        F.expr(f"approx_top_k_accumulate(word, {n_slots})").alias("sketch"),
        F.count("word").alias("n"),
    )
    # Group by a constant: a global aggregation would also run on tasks with no sketch, and fail.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_slots})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {n_candidates})")
    estimates_df = merged_df.select(
        F.inline(candidates).alias("word", "n_estimate"), "n_total"
    )
    return estimates_df.filter(F.col("n_estimate") / F.col("n_total") >= min_share)


def estimate_distinct_words(df: DataFrame, words: Column | str, by: str) -> DataFrame:
    """Compute exact ``n_words`` and approximate ``n_distinct`` per group, plus an ``is_total`` row.

    The estimates use HyperLogLog sketches with a standard error of about 0.6 percent. Sketches are
    merged in two stages so that no single task has to read all the sketches of a large group.
    """
    groups_df = (
        df.select(by, _merge_group_column(), F.explode_outer(words).alias("word"))
        .groupBy(by, "_merge")
        .agg(
            F.count("word").alias("n_words"),
            F.hll_sketch_agg("word", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy(by)
        .agg(
            F.sum("n_words").alias("n_words"), F.hll_union_agg("sketch").alias("sketch")
        )
    )
    total_df = groups_df.select(
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined_df = groups_df.withColumn("is_total", F.lit(False)).unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    n_distinct = F.hll_sketch_estimate("sketch").alias("n_distinct")
    return combined_df.select("is_total", by, "n_words", n_distinct)


def _merge_group_column() -> Column:
    """Return the ``_merge`` grouping key, shared by a bounded number of adjacent partitions."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("_merge")
