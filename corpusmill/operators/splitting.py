"""Assign rows to the train, val and test splits."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column, div
from corpusmill.functions.hashing import PORTABLE_HASH_RANGE, portable_hash
from corpusmill.operators.ordering import add_random_row_number
from corpusmill.settings import SplitSettings

SPLIT_NAMES = TRAIN, VAL, TEST = "train", "val", "test"


class Splits(NamedTuple):
    """The train, val and test splits. Their schemas may differ because test is never cleaned."""

    train: DataFrame
    val: DataFrame
    test: DataFrame

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over ``(split name, DataFrame)`` pairs."""
        return zip(SPLIT_NAMES, self)


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union the splits and add a ``split`` name column. Missing columns are filled with null."""
    named_dfs = (df.withColumn("split", F.lit(name)) for name, df in splits.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), named_dfs)


def require_non_null_key(key: Column | str) -> Column:
    """Return the key column, failing the job if any key is null."""
    return F.coalesce(as_column(key), F.raise_error("Cannot split rows on a null key."))


def split_of(key: Column | str, settings: SplitSettings = SplitSettings()) -> Column:
    """Return the split name for a key, based only on its hash. A null key fails the job.

    To keep related rows in the same split, such as those of one thread, give them the same key.
    """
    key_hash = portable_hash(settings.seed, "split", require_non_null_key(key))
    test_fraction = _to_fraction(settings.test_ratio)
    holdout_fraction = test_fraction + (1 - test_fraction) * _to_fraction(
        settings.val_ratio
    )
    return (
        F.when(key_hash >= int(holdout_fraction * PORTABLE_HASH_RANGE), TRAIN)
        .when(key_hash >= int(test_fraction * PORTABLE_HASH_RANGE), VAL)
        .otherwise(TEST)
    )


def split_rows(
    df: DataFrame, key: str, settings: SplitSettings = SplitSettings()
) -> Splits:
    """Split a DataFrame using ``split_of``. Each split is a filter, so there is no shuffle."""
    split = split_of(key, settings)
    return Splits(*(df.filter(split == name) for name in SPLIT_NAMES))


def with_stratified_split(
    df: DataFrame, key: str, label_col: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column with exact per-label ratios, assigning the remainder to train.

    ``key`` must be unique and non-null. Unlike with ``split_of``, adding rows can move existing
    rows to another split.
    """
    ranked_df = add_random_row_number(
        df, [key], "_rank", settings.seed, "stratify", [label_col], "_n"
    )
    n_test = _scale_count(F.col("_n"), settings.test_ratio)
    n_val = _scale_count(F.col("_n") - n_test, settings.val_ratio)
    rank = F.col("_rank")
    split = (
        F.when(rank < n_test, TEST).when(rank < n_test + n_val, VAL).otherwise(TRAIN)
    )
    return ranked_df.withColumn("split", split).drop("_rank", "_n")


def compute_label_distribution(
    df: DataFrame, label_col: str, split_col: Column | str = "split"
) -> DataFrame:
    """Compute ``n_texts``, ``label_share`` and ``train_share`` for each split and label.

    ``label_share`` is the label's fraction of that split; ``train_share`` is its fraction of train.
    """
    counts_df = (
        df.select(label_col, as_column(split_col).alias("_split"))
        .groupBy(label_col)
        .agg(*[F.count_if(F.col("_split") == name).alias(name) for name in SPLIT_NAMES])
    )
    totals_df = counts_df.select(
        F.struct(*[F.sum(name).alias(name) for name in SPLIT_NAMES])
    )

    def compute_label_share(name: str) -> Column:
        return F.try_divide(name, F.col("_totals")[name])

    def build_split_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("split"),
            label_col,
            F.col(name).alias("n_texts"),
            compute_label_share(name).alias("label_share"),
            compute_label_share(TRAIN).alias("train_share"),
        )

    split_stats = F.array(*map(build_split_stats, SPLIT_NAMES))
    return counts_df.withColumn("_totals", totals_df.scalar()).select(
        F.inline(split_stats)
    )


def _to_fraction(ratio: float) -> Fraction:
    """Convert a ratio to a fraction without floating-point error, so 0.2 is exactly 1/5."""
    return Fraction(ratio).limit_denominator(10**6)


def _scale_count(count: Column, ratio: float) -> Column:
    fraction = _to_fraction(ratio)
    return div(count * fraction.numerator, fraction.denominator)
