"""Row ordering and batching for model input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import div
from corpusmill.operators.ordering import add_random_row_number, add_row_number
from corpusmill.operators.shuffling import shuffle_with_buffer
from corpusmill.settings import BatchSettings

_BATCH_COLUMNS = ("batch_id", "n_rows", "is_full")


def number_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_no`` in ascending order of the unique ``key``.

    Only the keys are sorted. If a key is duplicated, its rows get the same number.
    """
    return df.join(add_row_number(df.select(*key).distinct(), key, "row_no"), list(key))


def number_rows_shuffled(
    df: DataFrame, key: Sequence[str], settings: BatchSettings = BatchSettings()
) -> DataFrame:
    """Add a zero-based ``row_no`` in a deterministic shuffled order of the unique ``key``."""
    if settings.shuffle == "full":
        return add_random_row_number(df, key, "row_no", settings.seed, "shuffle")
    row_numbers = shuffle_with_buffer(df, key, (), settings.buffer_size, settings.seed)
    return df.join(row_numbers.select(*key, "row_no"), list(key))


def batch(df: DataFrame, settings: BatchSettings = BatchSettings()) -> DataFrame:
    """Group rows with consecutive ``row_no`` into batches.

    A batch has ``batch_id``, ``n_rows``, ``is_full`` and, for every column of ``df``, an array
    of the same name with its values in row order. Only the last batch can be partial.
    """
    columns = ["row_no", *[name for name in df.columns if name != "row_no"]]
    batch_id = div(F.col("row_no"), settings.batch_size)
    # Map-side aggregation would save nothing, as a batch's rows are spread across partitions.
    grouped = (
        df.withColumn("batch_id", batch_id)
        .repartition("batch_id")
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows"))
    )
    batches = grouped.select(
        "batch_id",
        F.size("_rows").alias("n_rows"),
        (F.size("_rows") == settings.batch_size).alias("is_full"),
        *[F.col("_rows")[name].alias(name) for name in columns],
    )
    return batches.filter("is_full") if settings.drop_remainder else batches


def unbatch(batches: DataFrame) -> DataFrame:
    """Explode batches back into individual rows, each with its ``batch_id``."""
    columns = [name for name in batches.columns if name not in _BATCH_COLUMNS]
    return batches.select("batch_id", F.inline(F.arrays_zip(*columns)))
