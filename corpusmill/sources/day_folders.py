"""Persist job state partitioned by day, so that a job rereads only the partitions it needs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.sources import files

_DAY_COLUMN = "day_no"
_SECONDS_PER_DAY = 86_400
# Sentinel partition for rows with a null timestamp. No valid timestamp is this far in the past.
_NULL_DAY_PARTITION = -(10**9)


def day_no(time_col: str) -> Column:
    """Return a timestamp's UTC day number since the Unix epoch. Nulls map to a sentinel value."""
    return F.coalesce(
        F.floor(F.unix_seconds(time_col) / _SECONDS_PER_DAY), F.lit(_NULL_DAY_PARTITION)
    ).alias(_DAY_COLUMN)


def is_null_or_between(
    time_col: str, min_micros: int | None, max_micros: int | None
) -> Column:
    """Check if a timestamp is null or within inclusive bounds. Supports predicate pushdown."""
    lower, upper = (
        F.timestamp_micros(F.lit(bound or 0)) for bound in (min_micros, max_micros)
    )
    return F.col(time_col).between(lower, upper) | F.col(time_col).isNull()


@dataclass(frozen=True)
class DayPartitionedTable:
    """An append-only Parquet table, partitioned by the day of the column named by ``time``.

    Retrying an interrupted append can write its rows twice, so readers must tolerate duplicates.
    """

    folder: str
    time: str

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        df.select("*", day_no(self.time)).write.parquet(
            self.folder, "append", _DAY_COLUMN
        )

    def during(self, df: DataFrame, whole_days: bool = False) -> DataFrame:
        """Read the partitions for the days present in ``df``, using the schema of ``df``.

        Unless ``whole_days`` is set, rows outside the time range of ``df`` are filtered out.
        """
        spark = df.sparkSession
        micros = F.unix_micros(self.time)
        if not files.exists(spark, self.folder):
            return df.limit(0)
        bounds_df = df.select(
            F.collect_set(day_no(self.time)), F.min(micros), F.max(micros)
        )
        days, min_micros, max_micros = bounds_df.first()
        partition_paths = (
            files.join(self.folder, f"{_DAY_COLUMN}={day}") for day in days
        )
        existing_paths = [path for path in partition_paths if files.exists(spark, path)]
        stored_df = (
            spark.read.schema(df.schema).parquet(*existing_paths)
            if existing_paths
            else df.limit(0)
        )
        return (
            stored_df
            if whole_days
            else stored_df.filter(is_null_or_between(self.time, min_micros, max_micros))
        )
