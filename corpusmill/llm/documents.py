"""Filtering and sampling helpers for document tables with unreliable ids and arbitrary columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.hashing import random_long
from corpusmill.operators.ordering import SlicedOrder
from corpusmill.workspace import materialize

ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, text_hash: bigint>"

_SAMPLE_SLICES = 256


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> Column:
    """Return a join key of id and text hash. Struct equality is null-safe, so null ids match."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def exclude_row_keys(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded``.

    The keys are materialized first so that Spark knows their size and can broadcast a small key
    set instead of shuffling the texts.
    """
    key_col = unused_name("unwanted")
    keys = materialize(excluded.select("row_key").distinct(), "unwanted").toDF(key_col)
    return docs.join(keys, row_key() == F.col(key_col), "left_anti")


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, per_label: int, seed: int
) -> DataFrame:
    """Sample up to ``per_label`` documents per label, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either are dropped. Sampling is
    based on a hash of the id. If an id has several texts, the lexicographically largest is used.
    The sampled ids are broadcast, so the caller must bound the number of labels.
    """
    labelled = labels.select(doc_id(), "label").dropna().distinct()
    label_counts = labelled.groupBy("label").count()
    random_key = random_long(seed, "training", "doc_id")
    # Oversample each label by about 2x (position <= 1) and rank only those candidates, in slices.
    sample_fraction = F.least((2 * per_label + 20) / F.col("count"), F.lit(1.0))
    position = (random_key / 2.0**64 + 0.5) / sample_fraction
    order = SlicedOrder(
        ["label"], [random_key, "doc_id"], F.floor(position * _SAMPLE_SLICES)
    )
    candidates = labelled.join(F.broadcast(label_counts), "label").filter(position <= 1)
    sampled = order.number(candidates, "place").filter(F.col("place") < per_label)
    return (
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
