"""Salted joins for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.session import get_parallelism

_SALT_COLUMN = "_salt"


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``left``, which may have hot keys, with ``right``, which has one row per key.

    Rows of ``left`` are salted with a hash of ``salt_cols`` to spread each key across tasks.
    A row of ``right`` is replicated only for the salts its key has, so neither side needs to be small.
    """
    salted = _salt(left, salt_cols)
    replicated = salted.select(*on, _SALT_COLUMN).distinct().join(right, list(on))
    return salted.join(replicated, [*on, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def with_group_size(
    df: DataFrame, group_col: str, salt_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of rows that share each row's ``group_col`` value, treating nulls as one group."""
    salted = _salt(df, salt_cols).withColumn("_group", F.struct(group_col))
    group_sizes = (
        salted.groupBy("_group", _SALT_COLUMN)
        .count()
        .select(
            "_group",
            _SALT_COLUMN,
            F.sum("count").over(Window.partitionBy("_group")).alias(output_col),
        )
    )
    return salted.join(group_sizes, ["_group", _SALT_COLUMN], "left").drop(
        "_group", _SALT_COLUMN
    )


def _salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    n_salts = 4 * get_parallelism(df.sparkSession)
    return df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
