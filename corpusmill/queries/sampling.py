"""Splitting, label encoding, rebalancing, shuffling and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import balancing
from corpusmill.operators.batching import batch, number_rows_by_key
from corpusmill.operators.edits import is_put
from corpusmill.operators.joins import with_group_size
from corpusmill.operators.labels import LabelEncoder, OneHotEncoder
from corpusmill.operators.shuffling import shuffle_with_buffer
from corpusmill.operators.splitting import (
    TEST,
    compute_label_distribution,
    split_of,
    split_rows,
    with_stratified_split,
)
from corpusmill.plans.datasets import write_shuffled_epochs
from corpusmill.queries.inputs import read_raw_splits, save
from corpusmill.sources.tables import read_deduplicated, read_table
from corpusmill.workspace import materialize, new_work_folder


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row to a split that any tool can reproduce from ``text_id``."""
    texts = read_table(spark, data_dir, "raw_texts")
    return texts.select("text_id", split_of("text_id").alias("split"))


def split_by_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair to a split by ``thread_id`` and add the thread's pair count."""
    pairs = read_deduplicated(spark, data_dir, "text_pairs", "thread_id")
    with_thread_size = with_group_size(pairs, "thread_id", ["pair_id"], "thread_pairs")
    split = split_of("thread_id").alias("split")
    return with_thread_size.select("pair_id", "thread_id", split, "thread_pairs")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign texts to train, val and test with exact stratification by label."""
    return with_stratified_split(_labels(spark, data_dir), "text_id", "class_label")


def split_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's count and proportion per split, alongside its proportion in train."""
    return compute_label_distribution(
        _labels(spark, data_dir), "class_label", split_of("text_id")
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a label encoder on train, then encode and decode each put update's label."""
    encoder = LabelEncoder.fit(_read_train_rows(spark, data_dir), "class_label")
    encoder.save(new_work_folder(spark, "label-encoder"))
    updates = read_table(spark, data_dir, "text_updates")
    puts = updates.filter(is_put()).select("update_id", "class_label").distinct()
    decoded = encoder.decode(
        encoder.encode(puts, "class_label"), "label_id", "decoded_label"
    )
    return decoded.select("update_id", "label_id", "decoded_label")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a one-hot encoder on train, then encode the train and val labels."""
    encoder = OneHotEncoder.fit(_read_train_rows(spark, data_dir), "class_label")
    encoder.save(new_work_folder(spark, "one-hot-encoder"))
    texts = _labels(spark, data_dir).withColumn("split", split_of("text_id"))
    encoded = encoder.encode(texts.filter(F.col("split") != TEST), "class_label")
    return encoded.select("text_id", "split", "one_hot")


def rebalance_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample train to the minority class size, save it and return the sampling plan."""
    plan = balancing.plan_undersampling(
        _read_train_labels(spark, data_dir), "text_id", "class_label"
    )
    plan = materialize(plan, "kept-texts")
    save(
        balancing.undersample(read_raw_splits(spark, data_dir).train, "text_id", plan),
        "balanced",
    )
    return plan


def rebalance_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample train to the majority class size, save it and return the copies per text."""
    plan = balancing.plan_oversampling(
        _read_train_labels(spark, data_dir), "text_id", "class_label"
    )
    plan = materialize(plan, "copies")
    save(
        balancing.oversample(read_raw_splits(spark, data_dir).train, "text_id", plan),
        "balanced",
    )
    return plan


def rebalance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a balanced class weight for each train document that has a quality label."""
    labels = split_rows(read_table(spark, data_dir, "labels"), "doc_id").train
    matched_labels = labels.join(
        read_table(spark, data_dir, "documents"), "doc_id", "left_semi"
    )
    return balancing.with_class_weights(
        matched_labels.select("doc_id", "quality"), "quality"
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two shuffled epochs of eight shards each and return every text's position."""
    texts = read_deduplicated(spark, data_dir, "raw_texts")
    shuffled = write_shuffled_epochs(
        texts, ["text_id"], new_work_folder(spark, "epochs"), epochs=(1, 2)
    )
    return shuffled.select("epoch", "text_id", "shard", "row_no")


def shuffle_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's position within its site before and after a 64-row shuffle buffer."""
    texts = read_deduplicated(spark, data_dir, "raw_texts", "site")
    return shuffle_with_buffer(texts, ["text_id"], by=["site"])


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pairs into batches of 32, ordered by ``pair_id``."""
    pairs = read_deduplicated(spark, data_dir, "text_pairs").select(
        "pair_id", "target_text"
    )
    return batch(number_rows_by_key(pairs, ["pair_id"])).select(
        "batch_id",
        F.col("pair_id").alias("pair_ids"),
        F.col("target_text").alias("target_texts"),
        "n_rows",
        "is_full",
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated(spark, data_dir, "raw_texts", "class_label")


def _read_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(_labels(spark, data_dir), "text_id").train


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read train without deduplicating, since duplicates do not affect the set of classes."""
    return split_rows(read_table(spark, data_dir, "raw_texts"), "text_id").train
