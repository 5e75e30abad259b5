"""Class balancing for training sets. Unlabelled rows are dropped.

Sampling is exact, and depends only on the seed and the keys, which must be unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import div
from corpusmill.operators.lookup import Lookup
from corpusmill.operators.ordering import add_random_row_number
from corpusmill.session import get_parallelism
from corpusmill.settings import DEFAULT_SEED

_COPIES_PER_BLOCK = 1024


def rebalance(
    train: DataFrame, key: str, label: str, method: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance classes by ``"under"``-sampling, ``"over"``-sampling or class ``"weights"``."""
    if method == "weights":
        return with_class_weights(train, label)
    if method == "under":
        return undersample(train, key, plan_undersampling(train, key, label, seed))
    if method == "over":
        return oversample(train, key, plan_oversampling(train, key, label, seed))
    raise ValueError(f"Unknown way to rebalance: {method!r}.")


def plan_undersampling(
    train: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return key, label and a ``kept`` flag that samples each class down to the smallest class size."""
    min_class_size = _count_by_class(train, label).select(F.min("count")).scalar()
    ranked = _rank_in_class(train, key, label, seed)
    return ranked.select(key, label, (F.col("_rank") < min_class_size).alias("kept"))


def undersample(train: DataFrame, key: str, plan: DataFrame) -> DataFrame:
    """Return the full rows selected by ``plan_undersampling``."""
    return train.join(plan.filter("kept").select(key), key, "left_semi")


def plan_oversampling(
    train: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return key, label and ``n_copies``, which sums to the largest class size within each class."""
    max_class_size = _count_by_class(train, label).select(F.max("count")).scalar()
    class_size, rank = F.col("_n"), F.col("_rank")
    n_copies = div(max_class_size + class_size - 1 - rank, class_size)
    return _rank_in_class(train, key, label, seed).select(
        key, label, n_copies.alias("n_copies")
    )


def oversample(train: DataFrame, key: str, plan: DataFrame) -> DataFrame:
    """Replicate rows according to ``plan_oversampling``, numbering copies from 0 in ``copy_no``.

    A row in a tiny class may need as many copies as the largest class has rows. To avoid skew,
    its copies are split into blocks and repartitioned. All other rows are exploded in place.
    """
    with_counts = train.join(plan.select(key, "n_copies"), key)
    last_copy_no = F.col("n_copies") - 1
    is_skewed = last_copy_no >= _COPIES_PER_BLOCK
    blocks = (
        with_counts.filter(is_skewed)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(_COPIES_PER_BLOCK))),
        )
        .repartition(get_parallelism(train.sparkSession), key, "_first")
        .unionByName(with_counts.filter(~is_skewed).withColumn("_first", F.lit(0)))
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_BLOCK - 1, last_copy_no)
    )
    return blocks.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "_first", "n_copies"
    )


def with_class_weights(train: DataFrame, label: str) -> DataFrame:
    """Add a ``class_weight`` that gives all classes equal total weight, with a mean weight of 1."""
    class_counts = _count_by_class(train, label)
    n_rows, n_classes = (
        class_counts.select(agg).scalar() for agg in (F.sum("count"), F.count("*"))
    )
    weights = Lookup(class_counts, [label], n_rows / (n_classes * F.col("count")))
    return weights.attach(_filter_labelled(train, label), [label], "class_weight")


def _filter_labelled(train: DataFrame, label: str) -> DataFrame:
    return train.filter(F.col(label).isNotNull())


def _count_by_class(train: DataFrame, label: str) -> DataFrame:
    return _filter_labelled(train, label).groupBy(label).count()


def _rank_in_class(train: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    keys = _filter_labelled(train, label).select(key, label)
    return add_random_row_number(keys, [key], "_rank", seed, "balance", [label], "_n")
