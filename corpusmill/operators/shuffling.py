"""Deterministic shuffles that depend only on the seed and the keys, which must be unique.

Only keys are processed: joining the result back is cheaper than shuffling full texts at each step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.hashing import random_long, random_int_below
from corpusmill.operators.ordering import (
    SlicedOrder,
    add_random_row_number,
    slice_by_range,
)
from corpusmill.settings import DEFAULT_SEED
from corpusmill.workspace import materialize


def shuffle_into_shards(
    df: DataFrame,
    key_cols: Sequence[str],
    epochs: Sequence[int],
    n_shards: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each key a ``shard`` and a zero-based ``row_no`` within it, for each ``epoch``."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sharded_df = df.select(
        F.explode(F.lit(list(epochs))).alias("epoch"), *key_cols
    ).withColumn("shard", random_int_below(n_shards, seed, "shard", "epoch", *key_cols))
    return add_random_row_number(
        sharded_df, ["epoch", *key_cols], "row_no", seed, "shuffle", ["epoch", "shard"]
    )


def shuffle_with_buffer(
    df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    buffer_size: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each key's position in its group before (``source_no``) and after (``row_no``) shuffling.

    Simulates a data loader's shuffle buffer, which is filled in key order. Each step emits the row
    in a random slot and replaces it with the next row. This can run in parallel because the slot
    is a hash of the step number: each row's slot is computed independently, and the row is emitted
    when the next row enters that slot. Rows left in the buffer are drained in random order.
    """
    sliced_df, source_order = slice_by_range(df.select(*key_cols, *by), by, key_cols)
    numbered_df = source_order.number(sliced_df, "source_no", "_n")
    source_no = F.col("source_no")
    slot = F.when(source_no < buffer_size, source_no).otherwise(
        random_int_below(buffer_size, seed, "slot", source_no, *by)
    )
    slots_df = materialize(numbered_df.withColumn("_slot", slot), "buffer-slots")
    slot_order = SlicedOrder([*by, "_slot"], ["source_no"], source_order.slice_no)
    evicted_df = (
        slot_order.following(slots_df, source_no, "_successor")
        .filter(F.col("_successor").isNotNull())
        .select(
            *key_cols,
            *by,
            source_no,
            (F.col("_successor") - buffer_size).alias("row_no")
        )
    )

    last_in_slot_df = slots_df.groupBy(*by, "_n", "_slot").agg(
        F.max(F.struct(source_no, *key_cols)).alias("_last")
    )
    drain_window = Window.partitionBy(*by, "_n").orderBy(
        random_long(seed, "drain", *key_cols), source_no
    )
    n_evicted = F.greatest(F.col("_n") - buffer_size, F.lit(0))
    drained_df = last_in_slot_df.select(*by, "_n", "_last.*").select(
        *key_cols,
        *by,
        source_no,
        (n_evicted + F.row_number().over(drain_window) - 1).alias("row_no")
    )
    return evicted_df.union(drained_df)
