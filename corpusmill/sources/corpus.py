"""Read and write the raw corpus as a directory of Parquet, CSV, JSON Lines or plain text files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmill import schemas
from corpusmill.settings import ColumnSettings
from corpusmill.sources import files
from corpusmill.sources.stored_table import StoredTable

RECORD_FORMATS = ("parquet", "csv", "jsonl")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: str = schemas.RAW_TEXTS,
    columns: ColumnSettings = ColumnSettings(),
) -> DataFrame:
    """Read a corpus with an explicit schema, failing the job on malformed records.

    The job also fails if a CSV header does not match the schema, or if a Parquet table is missing
    the schema's key or text columns. Other missing Parquet columns are filled with nulls.

    The ``"parquet"`` format also accepts a ``StoredTable``, so one job's output can feed the next.
    In CSV, an empty field is null and a quoted empty field is the empty string. With the ``"text"``
    format, each line becomes a record keyed by the line's hash, and all other columns are null.
    """
    _require_format(file_format, (*RECORD_FORMATS, "text"))
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no raw corpus or other table at {path}.")
    if file_format == "text":
        lines_df = spark.read.text(path).select(F.xxhash64("value"), "value")
        return conform_to_schema(
            lines_df.toDF(columns.key, columns.text), StructType.fromDDL(schema)
        )
    if file_format == "parquet":
        return _read_parquet(spark, path, StructType.fromDDL(schema), columns)
    reader = spark.read.schema(schema)
    if file_format == "jsonl":
        return reader.json(path, mode="FAILFAST")
    # Spark reads any field equal to nullValue as null, so use a sentinel that no field will match.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return reader.csv(path, multiLine=True, **strict_options, **_CSV_OPTIONS)


def write_corpus(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a corpus to a new directory so that it round-trips exactly through ``read_corpus``."""
    _require_format(file_format, RECORD_FORMATS)
    if file_format == "parquet":
        df.write.parquet(path)
    elif file_format == "jsonl":
        df.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)
    else:
        df.write.csv(
            path,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampFormat=_TIMESTAMP_FORMAT,
            **_CSV_OPTIONS,
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with nulls, and append ``extra_cols``."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None)

    return df.select(
        *[col_or_null(c.name).cast(c.dataType).alias(c.name) for c in schema],
        *extra_cols,
    )


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, columns: ColumnSettings
) -> DataFrame:
    stored_df = (
        StoredTable(spark, path).read() if StoredTable(spark, path).exists() else None
    )
    if required := {columns.key, columns.text, columns.target} & set(schema.names):
        if missing := required - set((stored_df or spark.read.parquet(path)).columns):
            raise ValueError(
                f"The table at {path} lacks the columns {sorted(missing)}."
            )
    return (
        conform_to_schema(stored_df, schema)
        if stored_df
        else spark.read.schema(schema).parquet(path)
    )


def _require_format(file_format: str, supported: tuple[str, ...]) -> None:
    if file_format not in supported:
        raise ValueError(
            f"Unknown corpus format {file_format!r}. Choose from {list(supported)}."
        )
