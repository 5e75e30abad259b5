"""Incremental aggregation over loads that may contain late-arriving and duplicate rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.sources.day_folders import DayPartitionedTable, is_null_or_between
from corpusmill.sources.stored_table import StoredTable

LOAD_ID_COLUMN = "load"


@dataclass(frozen=True)
class DeduplicationIndex:
    """An index of previously ingested keys, each with its load ID in ``LOAD_ID_COLUMN``.

    Duplicates share an event time, so a load only reads the time range it covers. Deduplication is
    exact no matter how late a row or its duplicate arrives, and keeps no state on the executors.
    """

    days: DayPartitionedTable
    key: str

    def unseen(
        self, df: DataFrame, load_id: int | str, is_committed: Column
    ) -> DataFrame:
        """Deduplicate by key and drop keys already ingested by a load matching ``is_committed``."""
        seen_df = self.days.during(self._ids(df, load_id)).filter(is_committed)
        new_df = df.dropDuplicates([self.key]).join(seen_df, self.key, "left_anti")
        return new_df.select(df.columns)

    def record(self, df: DataFrame, load_id: int | str) -> None:
        """Append a load's keys to the index. They have no effect until the load is committed."""
        self.days.append(self._ids(df, load_id))

    def _ids(self, df: DataFrame, load_id: int | str) -> DataFrame:
        return df.select(self.key, self.days.time, F.lit(load_id).alias(LOAD_ID_COLUMN))


@dataclass(frozen=True)
class AggregateTable:
    """A table with one row per ``key``, where ``combine`` maps each other column to its aggregate.

    If the first key column is a timestamp, only the time range covered by the new rows is read.
    """

    table: StoredTable
    key: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]

    def add(self, updates_df: DataFrame, metadata: Mapping) -> None:
        """Merge new totals with the stored ones and upsert them with the metadata in one commit."""
        if self.table.exists():
            aggregates = (
                agg_fn(name).alias(name) for name, agg_fn in self.combine.items()
            )
            updates_df = (
                self._stored_for(updates_df)
                .unionByName(updates_df)
                .groupBy(*self.key)
                .agg(*aggregates)
            )
        self.table.upsert(updates_df, self.key, metadata)

    def _stored_for(self, updates_df: DataFrame) -> DataFrame:
        stored_df = self.table.read()
        first_key = self.key[0]
        join_key = F.struct(*self.key)
        if dict(updates_df.dtypes)[first_key] == "timestamp":
            time_range = updates_df.select(
                F.unix_micros(F.min(first_key)), F.unix_micros(F.max(first_key))
            ).first()
            stored_df = stored_df.filter(is_null_or_between(first_key, *time_range))
        return stored_df.join(
            updates_df.select(join_key.alias("_key")),
            join_key == F.col("_key"),
            "left_semi",
        )
