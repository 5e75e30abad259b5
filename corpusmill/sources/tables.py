"""Readers for the standard tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.sources import files

_MIN_REPARTITION_BYTES = 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table with at-least-once delivery, deduplicated on the id in its first column.

    Each task drops its duplicates before the shuffle, so a heavily duplicated id causes no skew.
    Pass a few narrow ``columns`` to select only those and the id, which avoids a sort.
    """
    df = read_table(spark, data_dir, name)
    key = df.columns[0]
    return df.select(key, *columns).distinct() if columns else df.dropDuplicates([key])


def repartition_if_few_row_groups(df: DataFrame, parquet_path: str) -> DataFrame:
    """Repartition the rows of a Parquet file whose scan would leave most cores idle.

    Each row group is read by one task, so this applies to a single file with few row groups. A
    larger file or a folder of files keeps its scan partitioning and is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    row_group_sizes = files.get_row_group_sizes(spark, parquet_path, limit=num_cores)
    if (
        2 * len(row_group_sizes) <= num_cores
        and sum(row_group_sizes) > _MIN_REPARTITION_BYTES
    ):
        return df.repartition(num_cores)
    return df
