"""Materialize intermediate results in shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources import files

# Size limits for tables that may be embedded in query plans, and so sent to every executor.
SMALL_TABLE_ROWS = 500_000
SMALL_TABLE_BYTES = 32 * 2**20

_SHORT_ROW_BYTES = 512
_RUN_NAME = f"corpusmill-{uuid.uuid4().hex}"
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing ``tidying_up`` block, or else of the application.
    """
    parent = _step_folder.get()
    if parent is None:
        parent = files.join(_get_checkpoint_dir(spark), _RUN_NAME)
        files.make_temporary_folder(spark, parent)
    return files.generate_unique_path(parent, purpose)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Delete the block's work folders on exit. Only data saved elsewhere outlives the block."""
    folder = new_work_folder(spark, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        files.discard(spark, folder)


def materialize(
    rows: DataFrame, purpose: str = "table", by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once, write them to a work folder and return a scan of the result.

    If ``by`` is given, the output is partitioned by that column to allow partition pruning.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark, purpose)
    rows.write.parquet(folder, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_count(
    rows: DataFrame, condition: Column, purpose: str = "table"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("n")), purpose
    )
    return materialized_df, observation.get["n"]


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect ``rows`` to the driver if within the small-table limits; otherwise return None.

    An initial probe collects only as many rows as the limits allow, with long rows nulled out. If
    that does not return the whole table, its size is computed on the executors before any more
    data is collected.
    """
    n_bytes = F.octet_length(
        F.concat_ws("", *(rows[name].cast("string") for name in rows.columns))
    )
    max_probe_rows = min(SMALL_TABLE_ROWS, SMALL_TABLE_BYTES // _SHORT_ROW_BYTES)
    is_short = n_bytes <= _SHORT_ROW_BYTES
    masked_columns = (F.when(is_short, rows[name]).alias(name) for name in rows.columns)
    masked_df = rows.select(*masked_columns, F.when(is_short, True).alias("_short"))
    probe = masked_df.limit(max_probe_rows + 1).toArrow()
    if len(probe) <= max_probe_rows and not probe["_short"].null_count:
        return probe.drop_columns("_short")
    sizes_df = rows.select(n_bytes.alias("n_bytes")).limit(SMALL_TABLE_ROWS + 1)
    n_rows, total_bytes = sizes_df.agg(F.count("*"), F.sum("n_bytes")).first()
    return (
        rows.toArrow()
        if n_rows <= SMALL_TABLE_ROWS and total_bytes <= SMALL_TABLE_BYTES
        else None
    )


def to_single_partition_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a single-partition DataFrame, so it is written as one file."""
    return spark.createDataFrame(table).coalesce(1)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpusmill-"))
    return sc.getCheckpointDir()
