"""Window functions over groups that are too large for a single task.

A standard window sends each group to one task. Here each group is split into ordered slices that
are processed independently, and one summary row per slice propagates the result across slices.
The output is identical to that of a standard window, regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column
from corpusmill.functions.hashing import random_long
from corpusmill.session import get_parallelism
from corpusmill.workspace import materialize

# The slice comes first because Spark sorts fastest on a numeric leading key.
_SLICE_GROUP_COLUMNS = ["_slice", "_group"]
_SLICES_PER_TASK = 8
# Up to this size, a single-task sort is cheaper than sampling, writing and rereading slices.
_MAX_UNSLICED_ROWS = 100_000


@dataclass(frozen=True)
class SlicedOrder:
    """A sort order within each group, with a slice number that is non-decreasing in that order.

    ``order`` must be unique within a group. Null is treated as a regular group value.
    """

    by: Sequence[str]
    order: Sequence[Column | str]
    slice_no: Column

    def number(
        self, df: DataFrame, output_col: str, size_col: str | None = None
    ) -> DataFrame:
        """Add a zero-based row number within each group and, optionally, the group size."""
        keyed_df = self._with_cells(df)
        offsets_df = (
            keyed_df.groupBy(_SLICE_GROUP_COLUMNS)
            .count()
            .select(
                *_SLICE_GROUP_COLUMNS,
                F.sum("count").over(_preceding_slices_window()).alias("_offset"),
                F.sum("count")
                .over(Window.partitionBy("_group"))
                .alias(size_col or "_size"),
            )
        )
        slice_row_number = F.row_number().over(
            Window.partitionBy(_SLICE_GROUP_COLUMNS).orderBy(*self.order)
        )
        return (
            keyed_df.withColumn(output_col, slice_row_number)
            .join(offsets_df, _SLICE_GROUP_COLUMNS, "left")
            .withColumn(
                output_col, F.coalesce("_offset", F.lit(0)) + F.col(output_col) - 1
            )
            .drop(*_SLICE_GROUP_COLUMNS, "_offset", "_size")
        )

    def running_sum(self, df: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        partials_df = self._fold(
            df, F.col(value), F.sum("_value"), F.sum("_value"), F.asc
        )
        total = sum(
            F.coalesce(term, F.lit(0)) for term in ("_inside", "_carried", value)
        )
        return partials_df.withColumn(output_col, total).drop("_inside", "_carried")

    def previous(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows of the group."""
        return self._nearest(df, as_column(value), F.max_by, F.asc, output_col)

    def following(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add the first non-null ``value`` from the following rows of the group."""
        return self._nearest(df, as_column(value), F.min_by, F.desc, output_col)

    def _nearest(
        self,
        df: DataFrame,
        value: Column,
        agg_fn: Callable,
        direction: Callable,
        output_col: str,
    ) -> DataFrame:
        sort_key = F.when(F.col("_value").isNotNull(), F.struct(*self.order))
        last_non_null = F.last("_value", ignorenulls=True)
        partials_df = self._fold(
            df, value, agg_fn("_value", sort_key), last_non_null, direction
        )
        nearest_value = F.coalesce("_inside", "_carried")
        return partials_df.withColumn(output_col, nearest_value).drop(
            "_inside", "_carried"
        )

    def _fold(
        self,
        df: DataFrame,
        value: Column,
        slice_agg: Column,
        running_agg: Column,
        direction: Callable[[Column | str], Column],
    ) -> DataFrame:
        """Add ``running_agg`` over prior rows in the slice (``_inside``) and prior slices (``_carried``).

        ``slice_agg`` and ``running_agg`` both aggregate the ``_value`` column. The first reduces a
        slice to one value, and the second is applied both to rows and to those per-slice values.
        """
        keyed_df = self._with_cells(df).withColumn("_value", value)
        carry_df = (
            keyed_df.groupBy(_SLICE_GROUP_COLUMNS)
            .agg(slice_agg.alias("_value"))
            .select(
                *_SLICE_GROUP_COLUMNS,
                running_agg.over(_preceding_slices_window(direction)).alias("_carried"),
            )
        )
        preceding_rows_window = (
            Window.partitionBy(_SLICE_GROUP_COLUMNS)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            keyed_df.withColumn("_inside", running_agg.over(preceding_rows_window))
            .join(carry_df, _SLICE_GROUP_COLUMNS, "left")
            .drop(*_SLICE_GROUP_COLUMNS, "_value")
        )

    def _with_cells(self, df: DataFrame) -> DataFrame:
        # Null struct fields compare as equal, which makes the join on the group key null-safe.
        group_key = F.struct(*self.by) if self.by else F.lit(0)
        return df.withColumns({"_group": group_key, "_slice": self.slice_no})


def slice_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SlicedOrder]:
    """Range-partition rows into slices of similar size, even if skewed, numbered in ``_range``.

    Spark samples the data to pick the boundaries, so the result is materialized to keep them stable.
    There are several slices per task because later steps redistribute them by hash.
    """
    n_tasks = get_parallelism(df.sparkSession)
    partitioned_df = df.repartitionByRange(_SLICES_PER_TASK * n_tasks, *by, *order_by)
    sliced_df = partitioned_df.withColumn("_range", F.spark_partition_id())
    materialized_df = materialize(sliced_df.coalesce(n_tasks), "ranges")
    return materialized_df, SlicedOrder(by, order_by, F.col("_range"))


def add_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    size_col: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in ascending ``order_by`` order.

    Pass ``max_rows`` if the row count has a known upper bound, so small tables can skip slicing.
    It only affects the query plan; every row is numbered either way.
    """
    if max_rows is not None and max_rows <= _MAX_UNSLICED_ROWS:
        window = Window.partitionBy(*by)
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint") - 1
        size_columns = {size_col: F.count("*").over(window)} if size_col else {}
        return df.coalesce(1).withColumns({output_col: row_number, **size_columns})
    sliced_df, ordering = slice_by_range(df, by, order_by)
    return ordering.number(sliced_df, output_col, size_col).drop("_range")


def add_random_row_number(
    df: DataFrame,
    key: Sequence[str],
    output_col: str,
    seed: int,
    purpose: str,
    by: Sequence[str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Add zero-based row numbers per group, in a pseudo-random order set by the seed and keys."""
    sort_key = random_long(seed, purpose, *key)
    slice_bits = (_SLICES_PER_TASK * get_parallelism(df.sparkSession) - 1).bit_length()
    ordering = SlicedOrder(
        by, [sort_key, *key], F.shiftright(sort_key, 64 - slice_bits)
    )
    return ordering.number(df, output_col, size_col)


def _preceding_slices_window(direction: Callable[[str], Column] = F.asc) -> WindowSpec:
    window = Window.partitionBy("_group").orderBy(direction("_slice"))
    return window.rowsBetween(Window.unboundedPreceding, -1)
