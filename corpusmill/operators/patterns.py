"""Subsequence matching of a table of search strings (needles) against a corpus."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.subsequence import find_matching_needles, contains_subsequence
from corpusmill.workspace import collect_if_small, materialize

NEEDLES_PER_BLOCK = 2048
TEXT_BYTES_PER_BLOCK = 32 * 2**20


def count_subsequence_matches(
    patterns_df: DataFrame, needle_col: str, texts: DataFrame, key: str, text: str
) -> DataFrame:
    """Add each pattern's count of distinct matching keys (``n_texts``) and minimum (``first_key``).

    The corpus is read once, with no row-level cross join of patterns and texts. Needles that fit
    in one block are sent to the scan tasks, and only keys and their matches are shuffled. Larger
    sets stay on the executors, where each needle block is cogrouped with each text block. Rows with
    the same key must have the same text. A null needle or text never matches.
    """
    needles = patterns_df.select(needle_col).dropna().distinct()
    collected = collect_if_small(needles.limit(NEEDLES_PER_BLOCK + 1))
    if collected is not None and len(collected) <= NEEDLES_PER_BLOCK:
        counts_df = _count_matches_by_scan(
            texts, key, text, collected[needle_col].to_pylist() or [""]
        )
    else:
        counts_df = _count_matches_by_block(
            texts.select(key, text).toDF("key", "text"), needles.toDF("text")
        )
    counts_df = counts_df.toDF(needle_col, "n_texts", "first_key")
    return patterns_df.join(counts_df, needle_col, "left").fillna({"n_texts": 0})


def _count_matches_by_scan(
    texts: DataFrame, key: str, text: str, needles: list[str]
) -> DataFrame:
    return (
        texts.select(key, find_matching_needles(text, needles).alias("_hits"))
        .distinct()
        .select(key, F.explode_outer("_hits").alias("_needle_no"))
        .groupBy("_needle_no")
        .agg(F.count("*").alias("n_texts"), F.min(key).alias("first_key"))
        .select(F.get(F.lit(needles), "_needle_no"), "n_texts", "first_key")
    )


def _count_matches_by_block(texts: DataFrame, needles: DataFrame) -> DataFrame:
    texts = materialize(texts.dropDuplicates(["key"]), "texts")
    n_bytes = texts.select(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_text_blocks = math.ceil(n_bytes / TEXT_BYTES_PER_BLOCK)
    n_needle_blocks = math.ceil(max(needles.count(), 1) / NEEDLES_PER_BLOCK)

    def hash_to_block(n_blocks: int, hash_col: str) -> Column:
        return F.pmod(F.xxhash64(hash_col), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("bigint")))

    texts = texts.withColumn("row", hash_to_block(n_text_blocks, "key")).withColumn(
        "column", explode_blocks(n_needle_blocks)
    )
    needles = needles.withColumn("row", explode_blocks(n_text_blocks)).withColumn(
        "column", hash_to_block(n_needle_blocks, "text")
    )
    blocks = texts.groupBy("row", "column").cogroup(needles.groupBy("row", "column"))
    matches_df = blocks.applyInArrow(
        _count_block_matches, f"needle string, n bigint, key {texts.dtypes[0][1]}"
    )
    return matches_df.groupBy("needle").agg(F.sum("n"), F.min("key"))


def _count_block_matches(texts: pa.Table, needles: pa.Table) -> pa.Table:
    counts, min_keys = [], []
    for needle in needles["text"].to_pylist():
        matched_keys = texts["key"].filter(
            pa.array(contains_subsequence(texts["text"], needle), pa.bool_())
        )
        counts.append(len(matched_keys))
        min_keys.append(pc.min(matched_keys).as_py())
    columns = [
        needles["text"],
        pa.array(counts, pa.int64()),
        pa.array(min_keys, texts["key"].type),
    ]
    return pa.table(columns, ["needle", "n", "key"])
