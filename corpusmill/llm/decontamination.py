"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each sliding
window (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows select the same k-gram at
the same offset, so joining on fingerprints finds every shared window. Each fingerprint carries its
context words, which are used to extend a match in both directions. The texts are therefore read
once and never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.documents import (
    ROW_KEY_SCHEMA,
    row_key,
    text_or_empty,
    exclude_row_keys,
)
from corpusmill.llm.word_arrays import Words, build_byte_class_table, iter_chunk_slices
from corpusmill.workspace import materialize

# Maximum number of 64-bit cells (16 MB) in the Bloom filter that prunes non-matching fingerprints
# before the join. A saturated filter makes the join larger but does not change the result.
MAX_FILTER_CELLS = 2**21

_WORD_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
_FINGERPRINTS_SCHEMA = (
    "n_words bigint, prints array<struct<fingerprint: bigint, span: int, k: int, place: int,"
    " before: array<bigint>, after: array<bigint>>>"
)
# Padding for positions outside a text. The values differ so no match extends past a text boundary.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A word matches if it is part of ``window`` consecutive words shared with a benchmark item, or
    of a full occurrence of a shorter item. A document is contaminated if it has matching words and
    they make up at least ``min_percent`` of its words.
    """

    window: int = 13
    min_percent: float = 5

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1.")

    def spans_for(self, n_words: np.ndarray) -> np.ndarray:
        """Return the winnowing window size for each item length.

        Short lengths are rounded down to a power of two to limit the passes over the documents.
        """
        power_of_two = 2 ** np.log2(np.maximum(n_words, 1)).astype(int)
        return np.where(n_words >= self.window, self.window, power_of_two)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report the benchmark overlap of every row in ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.
    ``spans`` are the ranges of matching words, zero-based, from ``start`` to ``stop`` (exclusive).

    ``benchmark`` holds ``item_id`` and ``text``. Items without words match nothing and duplicate
    items count once. An item with a null id still matches, but is omitted from ``item_ids``.

    A null or empty text has no words and is never flagged, and an empty benchmark flags nothing.
    Texts are not truncated, duplicate rows get the same result, and other columns are ignored.
    """
    report = _build_contamination_report(docs, benchmark, rule)
    return report.select("row_key.doc_id", *report.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags as contaminated."""
    return exclude_row_keys(
        docs, _build_contamination_report(docs, benchmark, rule).filter("contaminated")
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_fingerprints = _fingerprint_benchmark(benchmark, rule)
    n_fingerprints, spans = item_fingerprints.agg(
        F.count("*"), F.collect_set("span")
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, n_fingerprints)
    )
    winnow = partial(_winnow_documents, rule, sorted(spans) or [rule.window], bloom)
    winnowed = docs.select(row_key(), text_or_empty()).mapInArrow(
        winnow, f"{ROW_KEY_SCHEMA}, {_FINGERPRINTS_SCHEMA}"
    )
    winnowed = materialize(winnowed, "fingerprints")
    matches = _merge(
        _extend_matches(
            winnowed.select("row_key", F.inline("prints")), item_fingerprints
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return winnowed.join(materialize(matches, "hits"), "row_key", "left").select(
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _fingerprint_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    items = benchmark.select("item_id", text_or_empty())
    schema = f"item_id {items.dtypes[0][1]}, {_FINGERPRINTS_SCHEMA}"
    min_match_length = F.least("n_words", F.lit(rule.window)).alias("needed")
    fingerprints = (
        items.mapInArrow(partial(_winnow_benchmark_items, rule), schema)
        .select("item_id", min_match_length, F.inline("prints"))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("place")
    )
    return materialize(fingerprints.distinct(), "item-fingerprints")


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build the filter for ``_bloom_might_contain``. Each fingerprint sets two bits of one cell."""
    n_cells = min(1 << (2 * n_fingerprints).bit_length(), MAX_FILTER_CELLS)
    cell_index = F.expr(f"(fingerprint >>> 12) & {n_cells - 1}")
    bitmask = F.expr(
        "(1L << int(fingerprint & 63)) | (1L << int((fingerprint >>> 6) & 63))"
    )
    nonzero_cells = (
        items.groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _bloom_might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bitmask = np.uint64(1) << (fingerprints & 63) | np.uint64(1) << (
        fingerprints >> 6 & 63
    )
    return cells[fingerprints >> 12 & len(cells) - 1] & bitmask == bitmask


def _extend_matches(doc_fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions and keep those that cover a full window."""

    def matching_context_length(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    start = F.col("place") - matching_context_length("before")
    stop = F.col("place") + F.col("k") + matching_context_length("after")
    return (
        doc_fingerprints.join(items, ["fingerprint", "span", "k"])
        .filter(stop - start >= F.col("needed"))
        .select("row_key", "item_id", start.alias("start"), stop.alias("stop"))
        .distinct()
    )


def _merge(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into contiguous spans."""
    doc_window = Window.partitionBy("row_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("row_key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .groupBy("row_key")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )


def _winnow_documents(
    rule: ContaminationRule,
    spans: list[int],
    bloom: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            winnower = _Winnower(batch[chunk_slice], rule, _DOCUMENT_EDGE)
            for span in spans:
                positions, fingerprints = winnower.minima(span)
                is_candidate = _bloom_might_contain(bloom.value, fingerprints)
                winnower.keep(span, positions[is_candidate], fingerprints[is_candidate])
            yield winnower.result()


def _winnow_benchmark_items(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            winnower = _Winnower(batch[chunk_slice], rule, _ITEM_EDGE)
            spans = rule.spans_for(winnower.words.counts)
            for span in np.unique(spans).tolist():
                positions, fingerprints = winnower.minima(span)
                uses_span = spans[winnower.words.owners()[positions]] == span
                winnower.keep(span, positions[uses_span], fingerprints[uses_span])
            yield winnower.result()


class _Winnower:
    """Collects fingerprints for a batch of texts. The batch's first column is the key."""

    def __init__(
        self, batch: pa.RecordBatch, rule: ContaminationRule, pad_value: int
    ) -> None:
        self.batch = batch
        self.rule = rule
        self.edge = pad_value
        self.words = Words.split(batch["text"], _WORD_BYTES)
        self.hashes = self.words.hashes()
        self.owners, self.prints = [], []

    def minima(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the minimum k-gram in each window of ``span`` words.

        Ties resolve to the leftmost k-gram.
        """
        k = self._gram_length(span)
        kgram_hashes = self.words.grams(self.hashes, k)
        starts = np.flatnonzero(self.words.remaining() >= span)
        if len(starts):
            starts += sliding_window_view(kgram_hashes, span - k + 1).argmin(axis=1)[
                starts
            ]
        positions = starts[np.diff(starts, prepend=-1) > 0]
        return positions, kgram_hashes[positions]

    def keep(self, span: int, positions: np.ndarray, fingerprints: np.ndarray) -> None:
        """Record fingerprints with enough context words to cover any window containing them."""
        k = self._gram_length(span)
        context_offsets = np.arange(min(2 * span - 1, self.rule.window) - k)
        row_indices = np.searchsorted(self.words.offsets, positions, "right") - 1
        fields = {
            "fingerprint": fingerprints.view(np.int64),
            "span": np.full(len(positions), span, np.int32),
            "k": np.full(len(positions), k, np.int32),
            "place": (positions - self.words.offsets[row_indices]).astype(np.int32),
            "before": self._words_at(
                positions[:, None] - 1 - context_offsets, row_indices
            ),
            "after": self._words_at(
                positions[:, None] + k + context_offsets, row_indices
            ),
        }
        self.owners.append(row_indices)
        self.prints.append(pa.record_batch(fields).to_struct_array())

    def result(self) -> pa.RecordBatch:
        """Return one row per text with its key, word count and recorded fingerprints."""
        row_indices = np.concatenate(self.owners)
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(self.batch) + 1))
        fingerprints = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(self.prints).take(order)
        )
        with_word_counts = self.batch.select([0]).append_column(
            "n_words", pa.array(self.words.counts)
        )
        return with_word_counts.append_column("prints", fingerprints)

    def _words_at(self, positions: np.ndarray, row_indices: np.ndarray) -> pa.ListArray:
        start = self.words.offsets[row_indices, None]
        stop = self.words.offsets[row_indices + 1, None]
        in_bounds = (positions >= start) & (positions < stop)
        values = np.full(positions.shape, self.edge, np.int64)
        values[in_bounds] = self.hashes.view(np.int64)[positions[in_bounds]]
        offsets = np.arange(len(positions) + 1) * positions.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    @staticmethod
    def _gram_length(span: int) -> int:
        return span * 3 // 5 + 1
