"""Backfill a streaming job by replaying historical data stored in tables."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.sources import files
from corpusmill.streaming.runner import StreamOutput
from corpusmill.workspace import new_work_folder


def backfill[Kept](
    job: Callable[..., Kept], source_dfs: Mapping[str, DataFrame], num_batches: int = 2
) -> Kept:
    """Replay historical data through ``job(*streams, output)`` and return its final result.

    ``source_dfs`` holds one DataFrame per stream, keyed by its arrival timestamp column name.
    Every row is delivered unchanged, in batches split by arrival time. The job stops after each
    batch and resumes from its checkpoint for the next, as a scheduled streaming job does.
    """
    spark = next(iter(source_dfs.values())).sparkSession
    output = StreamOutput(spark, new_work_folder(spark, "stream"))
    batch_filters = {
        time_col: _build_time_range_filters(df, time_col, num_batches)
        for time_col, df in source_dfs.items()
    }
    for batch_index in range(num_batches):
        streams = []
        for time_col, df in source_dfs.items():
            input_path = files.join(output.folder, "inbox", time_col)
            df.filter(batch_filters[time_col][batch_index]).write.mode(
                "append"
            ).parquet(input_path)
            streams.append(spark.readStream.schema(df.schema).parquet(input_path))
        result = job(*streams, output)
        output.wait()
    return result


def _build_time_range_filters(
    df: DataFrame, time_col: str, num_ranges: int
) -> list[Column]:
    """Build filters that split arrival times into equal-width ranges for predicate pushdown."""
    arrival_time = F.col(time_col)
    bounds = (
        F.coalesce(F.unix_micros(agg_func(arrival_time)), F.lit(0))
        for agg_func in (F.min, F.max)
    )
    min_micros, max_micros = df.select(*bounds).first()
    step_micros = (max_micros - min_micros) // num_ranges + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + i * step_micros))
        for i in range(num_ranges + 1)
    ]
    filters = [
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(boundaries)
    ]
    return [filters[0] | arrival_time.isNull(), *filters[1:]]
