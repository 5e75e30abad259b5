"""Extraction of input/target pairs from conversation turns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reply_pairs(turns: DataFrame) -> DataFrame:
    """Pair each assistant turn (``target_text``) with the user turn just before it (``input_text``).

    A user turn is keyed by the turn number of its reply, so one aggregation both pairs and
    deduplicates the turns. If a turn has several texts, the first in code point order is kept.
    """
    is_user = F.col("role") == "user"
    is_assistant = F.col("role") == "assistant"
    reply_turn = F.try_add("turn", is_user.cast("int"))
    return (
        turns.filter(is_user | is_assistant)
        .groupBy("conv_id", reply_turn.alias("turn"))
        .agg(
            F.min(F.when(is_user, F.col("text"))).alias("input_text"),
            F.min(F.when(is_assistant, F.col("text"))).alias("target_text"),
        )
        .dropna()
    )
