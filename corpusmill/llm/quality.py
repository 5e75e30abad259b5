"""A quality classifier: logistic regression over hashed word n-grams.

Shards are trained in parallel with follow-the-regularised-leader (FTRL) updates (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", KDD 2013), and their weights are then averaged.

A run of punctuation counts as a word. Each word also has a shape feature, which encodes the classes
of its first, second and last bytes, its length, and whether it repeats the previous word. Shape
n-grams generalise to words unseen in training. Feature values are counts divided by the text's
word count.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.hashing import random_long, random_int_below
from corpusmill.llm.documents import doc_id, sample_training_docs
from corpusmill.llm.word_arrays import (
    Words,
    build_byte_class_table,
    mix64,
    iter_chunk_slices,
)
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize_and_count, to_single_partition_df

# Caps the broadcast weight vector at 64 MB.
MAX_HASH_BITS = 24

_WORD_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[^\x20\x09-\x0d]")
_SHAPE_BYTE_CLASSES = build_byte_class_table(
    rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xff]"
)


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's dot product with the weights."""
        margins = np.bincount(
            self.rows, weights[self.columns] * self.values, self.n_rows
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word and shape n-grams of length 1 to ``longest`` into ``2 ** bits`` columns, plus a bias."""

    longest: int = 2
    bits: int = 20

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= MAX_HASH_BITS:
            raise ValueError(
                f"longest must be positive, and bits between 1 and {MAX_HASH_BITS}."
            )

    @property
    def size(self) -> int:
        """The number of feature columns, including the bias."""
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> CooMatrix:
        """Return a feature matrix with one row per text. A text with no words has only the bias term."""
        words = Words.split(texts, _WORD_BYTES)
        hashes = words.hashes()
        row_indices = words.owners()
        columns = [
            (words.grams(unigrams, n) >> 64 - self.bits).view(np.int64)
            for unigrams in (hashes, _hash_word_shapes(words, hashes, row_indices))
            for n in range(1, self.longest + 1)
        ]
        return CooMatrix(
            len(texts),
            np.concatenate([*[row_indices] * len(columns), np.arange(len(texts))]),
            np.concatenate([*columns, np.full(len(texts), self.size - 1)]),
            np.concatenate(
                [*[1 / words.counts[row_indices]] * len(columns), np.ones(len(texts))]
            ),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal, with per-weight learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 6
    batch_rows: int = 8

    def train(
        self, texts: pa.Array, labels: np.ndarray, hasher: NgramHasher
    ) -> np.ndarray:
        """Train for ``epochs`` passes over the texts, in input order, and return the weights."""
        linear_terms, grad_sq_sums = np.zeros((2, hasher.size))
        starts = range(0, len(texts), self.batch_rows)
        batches = [
            _compact_columns(hasher.of(texts.slice(start, self.batch_rows)))
            for start in starts
        ]
        for _ in range(self.epochs):
            for start, (active_cols, batch) in zip(starts, batches):
                old_sums = grad_sq_sums[active_cols]
                weights = self._leader(linear_terms[active_cols], old_sums)
                errors = (
                    batch.probabilities(weights)
                    - labels[start : start + self.batch_rows]
                )
                gradient = np.bincount(batch.columns, errors[batch.rows] * batch.values)
                grad_sq_sums[active_cols] = new_sums = old_sums + gradient**2
                linear_terms[active_cols] += (
                    gradient
                    - weights * (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha
                )
        return self._leader(linear_terms, grad_sq_sums)

    def _leader(self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores whole texts from 0 to 1, where a higher score means label 1 is more likely."""

    features: NgramHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        optimizer: FtrlOptimizer = FtrlOptimizer(),
        docs_per_label: int = 20_000,
        shard_bytes: int = 2**23,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on at most ``docs_per_label`` documents for each ``label``, 0 and 1.

        ``labels`` must contain ``doc_id`` and ``label``. Other labels and null ids are ignored, and
        duplicate rows count once. With no training data, every text scores 0.5. Each task trains
        on about ``shard_bytes`` of text.
        """
        binary_labels = labels.filter(F.col("label").isin(0, 1))
        sample = sample_training_docs(docs, binary_labels, docs_per_label, seed)
        sample, n_rows = materialize_and_count(sample, F.lit(True), "labelled")
        n_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
            texts = shard["text"].combine_chunks()
            shard_labels = shard["label"].to_numpy()
            weights = optimizer.train(texts, shard_labels, hasher) * len(shard) / n_rows
            nonzero = np.flatnonzero(weights)
            return pa.table({"feature": nonzero, "weight": weights[nonzero]})

        sparse_weights = (
            sample.withColumn("lot", random_long(seed, "order", "doc_id"))
            .groupBy(
                random_int_below(
                    math.ceil(n_bytes / shard_bytes), seed, "shard", "doc_id"
                )
            )
            .applyInArrow(train_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        return cls._from_sparse(hasher, sparse_weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the non-zero weights, overwriting any existing model."""
        nonzero = np.flatnonzero(self.weights)
        weights_df = to_single_partition_df(
            spark, pa.table({"feature": nonzero, "weight": self.weights[nonzero]})
        )
        StoredTable(spark, path).replace(weights_df, asdict(self.features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier."""
        table = StoredTable(spark, path)
        return cls._from_sparse(NgramHasher(**table.notes()), table.read().toArrow())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row. The score depends only on the row's full text.

        A null or empty text is scored by the bias alone, and identical texts get identical scores.
        """
        return docs.select(doc_id(), self._scores(docs).alias("score"))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return docs.filter(self._scores(docs) >= min_score)

    @classmethod
    def _from_sparse(
        cls, hasher: NgramHasher, sparse_weights: pa.Table
    ) -> "QualityClassifier":
        weights = np.zeros(hasher.size, np.float32)
        weights[sparse_weights["feature"].to_numpy()] = sparse_weights[
            "weight"
        ].to_numpy()
        return cls(hasher, weights)

    def _scores(self, docs: DataFrame) -> Column:
        hasher = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row_slice in iter_chunk_slices(texts, 2**18):
                scores[row_slice] = hasher.of(texts[row_slice]).probabilities(
                    broadcast_weights.value
                )
            return pa.array(scores)

        return F.arrow_udf(score_batch, "double")("text")


def _hash_word_shapes(
    words: Words, hashes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    byte_classes = np.frombuffer(words.data.translate(_SHAPE_BYTE_CLASSES), np.uint8)
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    shapes = 2 * np.frexp(words.ends - words.starts)[1] + is_repeat
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = 8 * shapes + byte_classes[positions]
    return mix64(shapes.astype(np.uint64))


def _compact_columns(matrix: CooMatrix) -> tuple[np.ndarray, CooMatrix]:
    """Return the active column indices and the matrix reindexed to them, with duplicate entries summed."""
    flat_indices, inverse = np.unique(
        matrix.columns * matrix.n_rows + matrix.rows, return_inverse=True
    )
    columns, rows = np.divmod(flat_indices, matrix.n_rows)
    is_new_column = np.diff(columns, prepend=-1) > 0
    values = np.bincount(inverse, matrix.values).astype(np.float32)
    remapped_columns = np.cumsum(is_new_column, dtype=np.int32) - 1
    return columns[is_new_column], CooMatrix(
        matrix.n_rows, rows.astype(np.int32), remapped_columns, values
    )
