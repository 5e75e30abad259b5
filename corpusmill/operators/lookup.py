"""Key-value lookups of words, labels and IDs against tables of any size.

A table within the small-table limits is inlined into the query plan as a constant, so lookups need
no shuffle and no Python UDF. When each row has a single key, only the smallest of these tables are
inlined and the rest are broadcast. Larger tables use a salted join to handle key skew. All
strategies return the same result.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column, json_constant
from corpusmill.operators.joins import salted_join
from corpusmill.workspace import collect_if_small, materialize, to_single_partition_df

LookupKey = Sequence[Column | str]
LookupAttemptsFn = Callable[[Column], Sequence[tuple["Lookup", LookupKey]]]
LookupResultFn = Callable[[Column, Column], Column]

# Spark's JSON parser, which builds the inlined constant, rejects longer field names.
_MAX_KEY_BYTES = 50_000
# Above this size, a broadcast join is faster than inlining when each row has a single key.
_MAX_INLINED_FOR_ONE_KEY = 2_000


def _default_result(item: Column, value: Column) -> Column:
    return value


class Lookup:
    """A lookup table with one value per key, applied to scalar columns or to array elements.

    The first key column should be the most selective. A key containing a null never matches.
    """

    def __init__(
        self, table: DataFrame, key_cols: Sequence[str], value: Column | str
    ) -> None:
        self.entries = table.select(
            *_alias_join_keys(key_cols), as_column(value).alias("_value")
        ).dropna()

    @cached_property
    def small_entries(self) -> pa.Table | None:
        """The collected string keys, values and key hashes, or None if the table is too large."""
        return collect_if_small(self.entries.withColumn("_hash", F.hash("_key0")))

    def is_inline(self) -> bool:
        """Return whether the table can be inlined. The first call collects it if it is small."""
        return self._buckets is not None

    def count(self) -> int:
        """Return the number of entries."""
        return (
            self.entries.count()
            if self.small_entries is None
            else self.small_entries.num_rows
        )

    @contextmanager
    def inlined(self, spark: SparkSession) -> Iterator[Callable[[LookupKey], Column]]:
        """Yield a key-to-value function for DataFrames built in the block. Requires ``is_inline``."""
        json_text, data_type, n_buckets = self._buckets
        with json_constant(spark, json_text, data_type) as buckets:

            def get_value(key: LookupKey) -> Column:
                key_parts = [as_column(part).cast("string") for part in key]
                bucket = F.get(buckets, F.pmod(F.hash(key_parts[0]), n_buckets))
                return reduce(getitem, key_parts, bucket)

            yield get_value

    def attach(self, df: DataFrame, key: LookupKey, output_col: str) -> DataFrame:
        """Add the value for each row's key as ``output_col``, or null if there is no match."""
        collected = self.small_entries
        join_keys = self.entries.columns[:-1]
        if collected is None:
            keyed_df = _with_row_ids(df).select("*", *_alias_join_keys(key))
            joined_df = salted_join(keyed_df, self.entries, join_keys, ["_row"])
        elif len(collected) > _MAX_INLINED_FOR_ONE_KEY or not self.is_inline():
            entries_df = F.broadcast(
                to_single_partition_df(df.sparkSession, collected.drop_columns("_hash"))
            )
            joined_df = df.select("*", *_alias_join_keys(key)).join(
                entries_df, join_keys, "left"
            )
        else:
            with self.inlined(df.sparkSession) as get_value:
                return df.withColumn(output_col, get_value(key))
        return joined_df.withColumn(output_col, F.col("_value")).drop(
            "_row", "_value", *join_keys
        )

    def attach_each(
        self,
        df: DataFrame,
        array_col: Column | str,
        key_fn: Callable[[Column], LookupKey],
        output_col: str,
        result_fn: LookupResultFn = _default_result,
    ) -> DataFrame:
        """Add an array of ``result_fn(item, value)`` for each element of ``array_col``, in order."""
        return attach_first_match(
            df, array_col, lambda item: [(self, key_fn(item))], output_col, result_fn
        )

    def drop_listed(
        self, df: DataFrame, array_col: str, key_fn: Callable[[Column], LookupKey]
    ) -> DataFrame:
        """Remove the elements of ``array_col`` whose key is in the lookup table."""
        if self.is_inline():
            with self.inlined(df.sparkSession) as get_value:
                return df.withColumn(
                    array_col,
                    F.filter(array_col, lambda item: get_value(key_fn(item)).isNull()),
                )
        masked_df = self.attach_each(
            df,
            array_col,
            key_fn,
            array_col,
            lambda item, value: F.when(value.isNull(), item),
        )
        return masked_df.withColumn(array_col, F.array_compact(array_col))

    @cached_property
    def _buckets(self) -> tuple[str, str, int] | None:
        """The entries as an array of hash buckets: its JSON text, data type and bucket count.

        Spark map lookups are linear scans, so the key's hash selects one small map to search.
        """
        if self.small_entries is None:
            return None
        buckets = [{} for _ in range(self.small_entries.num_rows + 1)]
        for *key, value, key_hash in zip(*self.small_entries.to_pydict().values()):
            if len("".join(key).encode()) > _MAX_KEY_BYTES:
                return None
            node = buckets[key_hash % len(buckets)]
            for part in key[:-1]:
                node = node.setdefault(part, {})
            node[key[-1]] = value
        *key_columns, (_, data_type) = self.entries.dtypes
        for _ in key_columns:
            data_type = f"map<string,{data_type}>"
        json_text = json.dumps(
            buckets, ensure_ascii=False, separators=(",", ":"), default=str
        )
        return json_text, f"array<{data_type}>", len(buckets)


def attach_first_match(
    df: DataFrame,
    array_col: Column | str,
    attempts_fn: LookupAttemptsFn,
    output_col: str,
    result_fn: LookupResultFn = _default_result,
) -> DataFrame:
    """Like ``Lookup.attach_each``, but try each ``(lookup, key)`` from ``attempts_fn`` in order.

    The first match supplies the value. The lookup tables must have the same schema.
    """
    lookups = dict.fromkeys(lookup for lookup, _ in attempts_fn(F.lit(None)))
    with ExitStack() as stack:
        inline_lookups = [lookup for lookup in lookups if lookup.is_inline()]
        getters = {
            lookup: stack.enter_context(lookup.inlined(df.sparkSession))
            for lookup in inline_lookups
        }

        def resolve_item(item: Column, match: Column | None) -> Column:
            values = [
                (
                    getters[lookup](key)
                    if lookup in getters
                    else F.when(match["no"] == attempt_no, match["_value"])
                )
                for attempt_no, (lookup, key) in enumerate(attempts_fn(item))
            ]
            return result_fn(item, F.coalesce(*values))

        if len(inline_lookups) == len(lookups):
            return df.withColumn(
                output_col,
                F.transform(array_col, lambda item: resolve_item(item, None)),
            )
        df = _join_large_tables(
            df.withColumn("_items", as_column(array_col)), attempts_fn
        )
        return df.withColumn(
            output_col, F.zip_with("_items", "_hits", resolve_item)
        ).drop("_items", "_hits")


def _join_large_tables(df: DataFrame, attempts_fn: LookupAttemptsFn) -> DataFrame:
    """Add ``_hits``: the attempt ``no`` and ``_value`` of the first join match for each of ``_items``."""
    df = _with_row_ids(df)
    table_ids, keys = {}, []
    for attempt_no, (lookup, key) in enumerate(attempts_fn(F.col("_item"))):
        if not lookup.is_inline():
            table_id = table_ids.setdefault(lookup, F.lit(attempt_no).alias("_table"))
            keys.append(
                F.struct(
                    F.lit(attempt_no).alias("no"), table_id, *_alias_join_keys(key)
                )
            )
    entries_df = reduce(
        DataFrame.union,
        [table.entries.select("*", id_col) for table, id_col in table_ids.items()],
    )

    exploded_df = df.select("*", F.posexplode("_items").alias("_position", "_item"))
    attempts_df = exploded_df.select("_row", "_position", F.inline(F.array(*keys)))
    sorted_results = F.sort_array(F.collect_list(F.struct("_position", "no", "_value")))
    results_df = (
        salted_join(
            attempts_df, entries_df, entries_df.drop("_value").columns, ["_row"]
        )
        .repartition("_row")
        .groupBy("_row")
        .agg(sorted_results.alias("_outcomes"))
    )

    def get_first_match(_: Column, position: Column) -> Column:
        item_results = [
            F.get("_outcomes", position * len(keys) + i) for i in range(len(keys))
        ]
        return F.coalesce(
            *[F.when(result["_value"].isNotNull(), result) for result in item_results]
        )

    joined_df = df.join(results_df, "_row", "left")
    return joined_df.withColumn("_hits", F.transform("_items", get_first_match)).drop(
        "_row", "_outcomes"
    )


def _alias_join_keys(key: LookupKey) -> list[Column]:
    return [
        as_column(part).cast("string").alias(f"_key{i}") for i, part in enumerate(key)
    ]


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ID to every row. Materialized because a retry could assign different IDs."""
    return materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "lookup-rows"
    )
