"""Small helpers for writing column expressions."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MAX_LITERAL_LENGTH = 20_000


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate the expression at every reference, which inside a
    higher-order function means once per array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


@contextmanager
def json_constant(spark: SparkSession, text: str, kind: str) -> Iterator[Column]:
    """Yield JSON as a constant column of type ``kind``, for DataFrames built inside the block.

    Large values are stored in a session variable, so they are parsed only once, are sent to tasks
    in binary form, and are not inlined in every query plan and event log entry.
    """
    value = F.from_json(F.lit(text), kind, {"mode": "FAILFAST"})
    if len(text) <= _MAX_LITERAL_LENGTH:
        yield value
        return
    variable_name = f"constant_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {variable_name} {kind}")
    try:
        value_df = spark.sql("VALUES (1)").select(value.alias("value"))
        spark.sql(
            f"SET VARIABLE ({variable_name}) = (SELECT value FROM {{row}})",
            row=value_df,
        )
        yield F.col(variable_name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {variable_name}")
