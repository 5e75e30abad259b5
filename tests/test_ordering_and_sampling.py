"""Tests for row numbering, splitting, class balancing, shuffling and batching."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusmill.functions.hashing import random_int_below
from corpusmill.operators import balancing
from corpusmill.operators.batching import (
    batch,
    number_rows_by_key,
    number_rows_shuffled,
    unbatch,
)
from corpusmill.operators.ordering import add_row_number, slice_by_range
from corpusmill.operators.shuffling import shuffle_into_shards, shuffle_with_buffer
from corpusmill.operators.splitting import split_of, split_rows, with_stratified_split
from corpusmill.settings import BatchSettings, SplitSettings
from tests.support import evaluate_column_function, make_df, session_options, tuples


def labelled(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return make_df(spark, list(enumerate([*labels, None])), "id bigint, label string")


def test_range_sliced_windows_match_native_window_functions(spark):
    rng = Random(2)
    groups = ["hot"] * 5 + ["a", None]
    values = [None] * 30 + [1, 2, 3]
    rows = [(rng.choice(groups), n, rng.choice(values)) for n in range(900)]
    sliced_df, order = slice_by_range(
        make_df(spark, rows, "g string, n int, v int"), ["g"], ["n"]
    )
    window = Window.partitionBy("g").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = [
        (order.number(sliced_df, "r"), F.row_number().over(window) - 1),
        (order.running_sum(sliced_df, "n", "r"), F.sum("n").over(window)),
        (order.previous(sliced_df, "v", "r"), F.last("v", True).over(preceding_window)),
        (
            order.following(sliced_df, "v", "r"),
            F.first("v", True).over(following_window),
        ),
    ]
    for result_df, expected_col in cases:
        assert tuples(result_df) == tuples(sliced_df.withColumn("r", expected_col))


@pytest.mark.parametrize("by", [[], ["g"]], ids=["whole", "grouped"])
def test_row_numbers_match_for_small_and_large_tables(spark, by):
    rows = [("a", "x"), ("a", "x"), ("a", ""), (None, "y"), (None, None)]
    df = make_df(spark, rows, "g string, word string").repartition(3)
    small_df, large_df = (
        add_row_number(df, ["word"], "r", by, "n", limit) for limit in (5, 10**9)
    )
    assert (small_df.dtypes, tuples(small_df)) == (large_df.dtypes, tuples(large_df))


def test_skewed_group_is_distributed_across_range_slices(spark):
    df = spark.range(40_000).select(
        F.lit("hot").alias("g"), F.pow("id", 4).alias("uneven")
    )
    sliced_df, _ = slice_by_range(df, ["g"], ["uneven"])
    assert (
        max(count for _, count in tuples(sliced_df.groupBy("_range").count())) < 10_000
    )


@pytest.mark.parametrize(
    "sample",
    [
        lambda df: with_stratified_split(df, "id", "label"),
        lambda df: balancing.plan_undersampling(df, "id", "label"),
        lambda df: balancing.plan_oversampling(df, "id", "label"),
        lambda df: shuffle_into_shards(df, ["id"], epochs=[1]),
        lambda df: shuffle_with_buffer(df, ["id"], ["label"]),
        lambda df: number_rows_shuffled(df, ["id"]),
    ],
    ids=["stratified", "under", "over", "shards", "buffer", "order"],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, sample):
    df = labelled(spark, a=310, b=70)
    expected = tuples(sample(df))
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            tuples(sample(df.repartition(5).sortWithinPartitions(F.desc("id"))))
            == expected
        )


def test_known_keys_map_to_expected_splits(spark):
    assert evaluate_column_function(spark, split_of, [0, 1, 2], "bigint") == [
        "val",
        "test",
        "train",
    ]


@pytest.mark.parametrize(
    ("test_ratio", "shares"),
    [(0.2, (0.64, 0.16, 0.2)), (0.5, (0.4, 0.1, 0.5)), (0, (0.8, 0.2, 0))],
)
def test_splits_cover_all_rows_and_match_test_ratio(spark, test_ratio, shares):
    splits = split_rows(spark.range(50_000), "id", SplitSettings(test_ratio))
    sizes = [split_df.count() for split_df in splits]
    assert sum(sizes) == 50_000
    assert [size / 50_000 for size in sizes] == pytest.approx(shares, rel=0.03)


def test_null_key_raises_in_every_split(spark):
    for split_df in split_rows(make_df(spark, [(1,), (None,)], "id bigint"), "id"):
        with pytest.raises(SparkRuntimeException, match="null key"):
            split_df.count()


def test_rebalance_supports_undersampling_oversampling_and_class_weights(spark):
    train_df = labelled(spark, a=5, b=2)

    def count_rebalanced_labels(method, *columns):
        balanced_df = balancing.rebalance(train_df, "id", "label", method)
        return Counter(tuples(balanced_df.select("label", *columns)))

    assert count_rebalanced_labels("under") == {("a",): 2, ("b",): 2}
    assert count_rebalanced_labels("over", "copy_no") == {
        ("a", 0): 5,
        ("b", 0): 2,
        ("b", 1): 2,
        ("b", 2): 1,
    }
    assert count_rebalanced_labels("weights", "class_weight") == {
        ("a", 0.7): 5,
        ("b", 1.75): 2,
    }


def test_oversampling_distributes_minority_row_copies_across_partitions(spark):
    oversampled_df = balancing.rebalance(
        labelled(spark, a=9000, b=1), "id", "label", "over"
    )
    rows = tuples(oversampled_df.select("label", "copy_no", F.spark_partition_id()))
    _, copy_numbers, partition_ids = zip(*[row for row in rows if row[0] == "b"])
    assert list(copy_numbers) == list(range(9000))
    assert len(set(partition_ids)) > 2


def test_buffered_shuffle_matches_sequential_reference(spark):
    n_rows, buffer_size = 3000, 64
    slots_df = spark.range(n_rows).select(
        "id", random_int_below(buffer_size, 42, "slot", "id")
    )
    buffer, emitted = list(range(buffer_size)), []
    for incoming_id, slot in tuples(slots_df)[buffer_size:]:
        emitted.append(buffer[slot])
        buffer[slot] = incoming_id

    shuffled_df = shuffle_with_buffer(spark.range(0, 7 * n_rows, 7), ["id"])
    row_numbers, order = map(
        list, zip(*tuples(shuffled_df.select("row_no", "source_no")))
    )
    assert row_numbers == list(range(n_rows))
    assert order[: len(emitted)] == emitted
    assert sorted(order[len(emitted) :]) == sorted(buffer)
    delays = [row_no - source_no for row_no, source_no in enumerate(order)]
    assert (
        delays.count(0)
        < 0.05 * n_rows
        < sum(delay > 64 for delay in delays)
        < 0.25 * n_rows
    )


def test_batches_are_consecutive_and_only_last_is_partial(spark):
    df = number_rows_by_key(labelled(spark, a=69).repartition(4), ["id"])

    def get_batch_sizes(settings):
        return tuples(batch(df, settings).select("batch_id", "n_rows", "is_full"))

    assert get_batch_sizes(BatchSettings()) == [
        (0, 32, True),
        (1, 32, True),
        (2, 6, False),
    ]
    assert get_batch_sizes(BatchSettings(30, drop_remainder=True)) == [
        (0, 30, True),
        (1, 30, True),
    ]
    assert tuples(unbatch(batch(df)).select(df.columns)) == tuples(df)


def test_range_slices_are_balanced_across_partitions(spark):
    sliced_df, _ = slice_by_range(spark.range(32_000), [], ["id"])
    partition_sizes = tuples(
        sliced_df.groupBy(F.pmod(F.hash("_range"), F.lit(8))).count()
    )
    assert (
        len(partition_sizes) == 8
        and max(count for _, count in partition_sizes) < 2 * 4_000
    )
