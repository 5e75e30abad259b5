"""Helpers for building test tables, injecting failures and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusmill import schemas

START_TIME = datetime(2025, 3, 7, 23, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``, which is on an hour boundary."""
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a Spark DDL string or a standard table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLES.get(schema, schema))
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a Spark DDL string or a standard table name."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value for deterministic comparison."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort row tuples with nulls first."""
    return sorted(rows, key=_sort_key)


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a standard table as dicts, without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_deduplicated_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a standard table, deduplicated by the ID in its first column."""
    return list(
        {
            next(iter(row.values())): row for row in records(data_dir, table_name)
        }.values()
    )


def evaluate_column_function(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in tuples(df.select("position", column_fn("value").alias("r")))
    ]


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at(
    owner: type, method: str, folder: str | None = None, afterwards: bool = False
):
    """Raise ``Stop`` before or after a method runs, optionally only for the table in ``folder``."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if folder and args[0].folder != folder:
            return original(*args)
        if afterwards:
            original(*args)
        raise Stop

    with patch.object(owner, method, inject_failure):
        yield


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def with_task_failure(rows: DataFrame) -> DataFrame:
    """Wrap a DataFrame so that the tasks computing it fail."""
    return rows.coalesce(1).where(F.assert_true(F.spark_partition_id() < 0).isNull())


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read by all tasks."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_scans(spark: SparkSession):
    """Yield a list of the columns read by each Parquet scan that the block writes or collects from."""
    scans, df_class = [], type(spark.range(0))

    def spy_on(owner, method):
        original = getattr(owner, method)

        def record_scans(self, *args, **options):
            plan = plan_of(self._df if owner is DataFrameWriter else self)
            for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan):
                scans.append(set(re.findall(r"(\w+)#", columns)))
            return original(self, *args, **options)

        return patch.object(owner, method, record_scans)

    with (
        spy_on(DataFrameWriter, "parquet"),
        spy_on(df_class, "toArrow"),
        spy_on(df_class, "collect"),
    ):
        yield scans


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, with a small tolerance for doubles."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(element) for element in value]
    return value is not None, value
