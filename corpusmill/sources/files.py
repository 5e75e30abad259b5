"""Helpers for small control files, using the same Hadoop file systems that Spark reads from."""

import uuid
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Stores where a file becomes visible atomically on close, and where a rename is a copy.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")

# Directories generated or published by this process. Only these can be deleted by discard().
_owned_folders: set[str] = set()


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def get_row_group_sizes(spark: SparkSession, path: str, limit: int) -> list[int]:
    """Return the compressed sizes in bytes of a Parquet file's first ``limit`` row groups.

    Returns an empty list if ``path`` is a directory.
    """
    fs, hadoop_path = _open(spark, path)
    if not fs.getFileStatus(hadoop_path).isFile():
        return []
    parquet_reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = parquet_reader.readFooter(fs.getConf(), hadoop_path).getBlocks()
    return [row_group.getCompressedSize() for row_group in islice(row_groups, limit)]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _open(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default file system."""
    if "://" in path:
        return path
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def generate_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique directory path under ``parent`` and mark it as owned by this process."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    _owned_folders.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory this process got from ``generate_unique_path``. Ignore any other path."""
    if path in _owned_folders:
        fs, hadoop_path = _open(spark, path)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(path)


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Check whether ``publish`` can write to ``path``: it is unused or owned by this process."""
    return path in _owned_folders or not exists(spark, path)


def publish(spark: SparkSession, staging_path: str, final_path: str) -> None:
    """Rename a staging directory from ``generate_unique_path`` to its final path.

    Replaces any directory that this process previously published there.
    """
    discard(spark, final_path)
    fs, source = _open(spark, staging_path)
    if exists(spark, final_path) or not fs.rename(source, _open(spark, final_path)[1]):
        raise FileExistsError(f"{staging_path} could not be renamed to {final_path}.")
    _owned_folders.remove(staging_path)
    _owned_folders.add(final_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _open(spark, path)
    if fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES:
        _create(fs, hadoop_path, text)
        return
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _create(fs, staging_path, text)
    if not fs.rename(staging_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(staging_path, hadoop_path, options)


def _create(fs: JavaObject, hadoop_path: JavaObject, text: str) -> None:
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Bypass checksums: a sidecar .crc file cannot be replaced atomically with its data file.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path
