"""Subsequence matching queries over text pairs and the full corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import subsequence
from corpusmill.operators.patterns import count_subsequence_matches
from corpusmill.sources.tables import read_repartitioned, read_table


def is_subsequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair's target is a character subsequence of its input."""
    flag_col = subsequence.is_subsequence("target_text", "input_text").alias(
        "is_subsequence"
    )
    return read_repartitioned(spark, data_dir, "text_pairs").select("pair_id", flag_col)


def subsequence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts containing each search pattern as a subsequence, and return the lowest matching id."""
    patterns_df = read_table(spark, data_dir, "search_patterns")
    texts_df = read_repartitioned(spark, data_dir, "raw_texts")
    match_counts_df = count_subsequence_matches(
        patterns_df, "needle", texts_df, "text_id", "raw_text"
    )
    return match_counts_df.select(
        "pattern_id", "n_texts", F.col("first_key").alias("first_text_id")
    )
