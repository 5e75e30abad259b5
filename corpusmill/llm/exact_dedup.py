"""Skew-resistant exact deduplication that keeps the most duplicated texts out of the shuffle.

Misra-Gries summaries identify candidate heavy hitters among the digests. An exact count verifies
them and picks the id to keep for each. The result is broadcast, so their duplicates are resolved
map-side. Every other digest accounts for at most ``1 / (counters + 1)`` of the rows and goes
through a regular shuffle. ``counters`` only sets the threshold between the two paths; the result
is the same for any value.

Texts are duplicates when their SHA-256 digests match, with null treated as empty. The row with the
largest ``doc_id`` in each group is kept, with null ids ranked lowest.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.documents import doc_id, unused_name, text_or_empty
from corpusmill.session import get_parallelism
from corpusmill.workspace import materialize

# A broadcast holds at most two digests per counter, so this caps it at about 10 MB.
MAX_COUNTERS = 2**17
_MIN_COUNTERS = 2**10


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``kept`` is true when the row's id equals its group's ``keep_id``, so it is also true for all
    copies of the retained row. Those copies count towards ``group_size``. Texts are read once, in
    full, and never shuffled. Other columns are ignored, and empty input yields no rows.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep exactly one row per distinct text. Ties on the largest id are broken arbitrarily."""
    digest_col, keep_id_col, size_col, rank_col = map(
        unused_name, ("digest", "keep_id", "size", "place")
    )
    heavy_hitters = find_heavy_hitters(_materialize_digests(docs), counters).toDF(
        digest_col, keep_id_col, size_col
    )
    dedup_window = Window.partitionBy(digest_col).orderBy(F.desc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(F.broadcast(heavy_hitters), digest_col, "left")
        .filter(
            F.col(size_col).isNull() | F.col(keep_id_col).eqNullSafe(F.col("doc_id"))
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, keep_id_col, size_col, rank_col)
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``digest``, ``keep_id`` and exact ``group_size`` for up to ``counters`` heavy hitters.

    A heavy hitter is any duplicated digest that accounts for more than ``1 / (counters + 1)`` of
    the rows. The summaries use twice as many counters, so a heavy hitter's estimated count stays
    above half that threshold, which few other digests can reach. The default is four counters per
    shuffle partition.
    """
    if counters is None:
        counters = min(
            max(4 * get_parallelism(digests.sparkSession), _MIN_COUNTERS), MAX_COUNTERS
        )
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {MAX_COUNTERS}.")
    threshold = digests.count() / (counters + 1)
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(_summarize_partition, 2 * counters + 1), "digest binary, n bigint"
        )
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > threshold / 2)
    )
    verified = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(threshold, 1))
    )
    return materialize(verified, "winners")


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Estimate item frequencies with a Misra-Gries summary of at most ``counters`` entries.

    Each count is underestimated by at most ``1 / (counters + 1)`` of the total number of items.
    """
    counts = Counter()
    for batch in batches:
        counts.update(batch)
        if len(counts) > counters:
            cutoff = nlargest(counters + 1, counts.values())[-1]
            counts = Counter(
                {item: n - cutoff for item, n in counts.items() if n > cutoff}
            )
    return counts


def _summarize_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = misra_gries((batch["digest"].to_pylist() for batch in batches), counters)
    if counts:
        yield pa.record_batch({"digest": list(counts), "n": list(counts.values())})


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(doc_id(), _text_digest().alias("digest")), "digests")


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
