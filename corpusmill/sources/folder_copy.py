"""Copy a directory of Parquet files byte for byte, without decoding any rows."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from corpusmill.session import get_parallelism
from corpusmill.sources import files
from corpusmill.sources.object_tasks import StoreConnection

_log = logging.getLogger(__name__)


def copy_parquet_folder(
    spark: SparkSession, source_dir: str, scratch_dir: str
) -> str | None:
    """Copy ``source_dir`` to a new directory under ``scratch_dir`` and return its path.

    Tasks stream the files in chunks and write each one atomically. Returns None if the executors
    cannot access both directories through ``pyarrow.fs``, for example on a file system that is
    configured only in Hadoop. Any later error fails the job.
    """
    files.make_folder(spark, scratch_dir)
    target_dir = files.generate_unique_path(scratch_dir, "copy")
    target_name = target_dir.rpartition("/")[2]
    roots = files.qualified(spark, source_dir), files.qualified(spark, scratch_dir)

    def copy_partition(names: Iterator[str]) -> list[str]:
        """Copy the named files, or return the error message if this task cannot connect."""
        try:
            source, destination = (
                StoreConnection(root, must_exist=True) for root in roots
            )
        except (OSError, pa.ArrowException) as error:
            return [str(error)]
        for name in names:
            destination.write(
                f"{target_name}/{name}", source.read(name), source.info(name).size
            )
        return []

    file_names = [
        n
        for n in files.list_folder(spark, source_dir)
        if n.endswith(".parquet") or n == "_SUCCESS"
    ]
    names_rdd = spark.sparkContext.parallelize(
        file_names, min(len(file_names), get_parallelism(spark))
    )
    if errors := names_rdd.mapPartitions(copy_partition).collect():
        _log.info("The files of %s cannot be copied: %s", source_dir, errors[0])
        return None
    return target_dir
