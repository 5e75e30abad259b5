"""Object store naming rules. Valid names cannot escape their bucket through path traversal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_KEY = ("bucket_name", "object_name")

BUCKET_NAME_PATTERN = "[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]"
MAX_PATH_SEGMENT_BYTES = 255


def is_valid_bucket(bucket: Column | str = "bucket_name") -> Column:
    """Return whether the bucket name is valid. Never null."""
    return F.coalesce(
        F.regexp_like(bucket, F.lit(rf"\A{BUCKET_NAME_PATTERN}\z")), F.lit(False)
    )


def is_valid_path(path: Column | str) -> Column:
    """Return whether every segment of a relative path is a valid file name. Never null."""

    def is_valid_segment(segment: Column) -> Column:
        return F.octet_length(segment).between(
            1, MAX_PATH_SEGMENT_BYTES
        ) & ~segment.isin(".", "..")

    return F.coalesce(F.forall(F.split(path, "/"), is_valid_segment), F.lit(False))


def is_valid_object(
    bucket: Column | str = "bucket_name", name: Column | str = "object_name"
) -> Column:
    """Return whether both the bucket name and the object name are valid. Never null."""
    return is_valid_bucket(bucket) & is_valid_path(name)


def object_path() -> Column:
    """Return the object's path relative to the store root: ``<bucket_name>/<object_name>``."""
    return F.concat("bucket_name", F.lit("/"), "object_name")
