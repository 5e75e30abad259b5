"""Per-server request totals across counter resets, from scrapes that may arrive out of order.

A late reading can fall between any two others and change the deltas on both sides. All readings
are therefore retained, on disk partitioned by day rather than in executor state. Each micro-batch
recomputes only the days it affects, then merges the daily summaries of the affected servers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.operators.counters import gain, is_reset
from corpusmill.operators.ordering import slice_by_range
from corpusmill.operators.scrapes import SCRAPE_ORDER_COLUMNS, readings
from corpusmill.sources import files
from corpusmill.sources.day_folders import DayPartitionedTable, day_no
from corpusmill.sources.stored_table import StoredTable
from corpusmill.streaming.runner import StreamOutput
from corpusmill.workspace import materialize

_SERVER_DAY_KEYS = ["server_name", "day_no"]


def keep_counter_totals(scrapes: DataFrame, output: StreamOutput) -> StoredTable:
    """Maintain ``n_readings``, ``n_resets``, ``total_increase`` and ``last_reading`` per server."""
    history = DayPartitionedTable(files.join(output.folder, "readings"), "scraped_at")
    summaries = output.table("day_summaries")
    totals = output.table("counter_totals")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df, "readings")
        history.append(batch_df)
        affected_keys_df = batch_df.select(
            "server_name", day_no("scraped_at")
        ).distinct()
        history_df = history.during(batch_df, whole_days=True).select(
            "*", day_no("scraped_at")
        )
        summaries.upsert(
            _summarize(
                history_df.join(affected_keys_df, _SERVER_DAY_KEYS, "left_semi")
            ),
            _SERVER_DAY_KEYS,
        )
        daily_df = summaries.read().join(affected_keys_df, "server_name", "left_semi")
        merged_df = _merge_summaries(daily_df, ["server_name"], "day_no")
        totals.upsert(merged_df.drop("first_reading"), ["server_name"])

    output.start("counter_totals", readings(scrapes), process_batch)
    return totals


def _summarize(readings_df: DataFrame) -> DataFrame:
    """Summarize readings per server and day, pre-aggregating over ranges of similar size."""
    sliced_df, _ = slice_by_range(
        readings_df.distinct(), _SERVER_DAY_KEYS, SCRAPE_ORDER_COLUMNS
    )
    row_summaries_df = sliced_df.withColumns(
        {
            "place": F.struct(*SCRAPE_ORDER_COLUMNS),
            "n_readings": F.lit(1),
            "n_resets": F.lit(0),
            "total_increase": F.lit(0.0),
            "first_reading": F.col("value"),
            "last_reading": F.col("value"),
        }
    )
    return _merge_summaries(
        _merge_summaries(row_summaries_df, ["_range", *_SERVER_DAY_KEYS], "place"),
        _SERVER_DAY_KEYS,
        "_range",
    )


def _merge_summaries(
    summaries_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge consecutive summaries, including the increases and resets at their boundaries."""
    first_reading = F.col("first_reading")
    prev_reading = F.col("before")
    window = Window.partitionBy(group_cols).orderBy(order_col)
    return (
        summaries_df.withColumn("before", F.lag("last_reading").over(window))
        .groupBy(group_cols)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            (
                F.sum("n_resets") + F.count_if(is_reset(first_reading, prev_reading))
            ).alias("n_resets"),
            F.sum(F.col("total_increase") + gain(first_reading, prev_reading)).alias(
                "total_increase"
            ),
            F.min_by(first_reading, order_col).alias("first_reading"),
            F.max_by("last_reading", order_col).alias("last_reading"),
        )
    )
