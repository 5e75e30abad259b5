"""Language identification with one unigram model per language over a shared vocabulary.

The vocabulary is fixed and public; only the piece probabilities are learned. A text's likelihood
is summed over all segmentations with the forward algorithm, and training uses
expectation-maximisation over the same sums (Kudo, "Subword Regularization", ACL 2018). Pieces never
cross word boundaries, so both training and inference operate on distinct words and their counts.

Words are runs of ASCII letters and non-ASCII characters in the lower-cased text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.documents import doc_id, sample_training_docs, text_or_empty
from corpusmill.llm.lattice import Lattice, PieceTrie
from corpusmill.llm.vocabulary import read_pieces
from corpusmill.llm.word_arrays import (
    Words,
    to_binary_array,
    build_byte_class_table,
    iter_chunk_slices,
)
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize, to_single_partition_df

UNDETERMINED = "und"
# Caps the broadcast model, which has one weight per (language, piece) pair, at 128 MB.
MAX_WEIGHTS = 2**25

_WORD_BYTES = build_byte_class_table(rb"[a-z\x80-\xff]")
_TEXT_CHUNK_BYTES = 2**22
_LATTICE_CELLS = 2**18


@dataclass(frozen=True)
class LanguageIdentifier:
    """Unigram language classifier. ``log_probs`` has shape ``(n_pieces, len(languages))``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: str | None = None,
        docs_per_language: int = 2_000,
        iterations: int = 3,
        smoothing: float = 0.01,
        seed: int = 42,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, sampling at most ``docs_per_language`` rows per language.

        Rows with a null language or id are ignored, and duplicate rows count once.
        ``vocabulary`` is the path to a rank file. ``smoothing`` is the fraction of probability
        mass distributed uniformly over all pieces.
        """
        trie = _read_trie(vocabulary)
        labels = docs.select("doc_id", F.col("lang").alias("label")).dropna()
        max_languages = MAX_WEIGHTS // trie.n_pieces
        doc_counts = dict(
            labels.distinct()
            .groupBy("label")
            .count()
            .orderBy("label")
            .take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"This vocabulary leaves room for only {max_languages} languages."
            )

        languages = list(doc_counts)
        word_counts = (
            sample_training_docs(docs, labels, docs_per_language, seed)
            .select("label", F.make_valid_utf8("text").alias("text"))
            .mapInArrow(
                partial(_count_words, languages), "language int, word binary, n bigint"
            )
            .groupBy("language", "word")
            .agg(F.sum("n").alias("n"))
        )
        word_counts = materialize(word_counts, "language-words")
        log_probs = np.full(
            (trie.n_pieces, len(languages)), -np.log(trie.n_pieces), np.float32
        )
        for _ in range(iterations):
            counts = _expected_counts(word_counts, trie, log_probs)
            probs = counts / np.maximum(counts.sum(axis=0), 1)
            log_probs = np.log((1 - smoothing) * probs + smoothing / trie.n_pieces)
        log_priors = np.log(
            [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
        )
        return cls(languages, log_priors, log_probs, trie)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row per language, overwriting any existing model. Excludes the vocabulary."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probs": pa.array(list(self.log_probs.T), pa.list_(pa.float32())),
        }
        model_df = to_single_partition_df(spark, pa.table(columns))
        StoredTable(spark, folder).replace(model_df, {"vocabulary": self.trie.digest()})

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, vocabulary: str | None = None
    ) -> "LanguageIdentifier":
        """Load a saved model. ``vocabulary`` must match the one used for training."""
        table = StoredTable(spark, folder)
        trie = _read_trie(vocabulary)
        languages, log_priors, log_probs = (
            table.read().toArrow().sort_by("lang").columns
        )
        if table.notes()["vocabulary"] != trie.digest():
            raise ValueError(
                f"The model in {folder} was fitted with another vocabulary."
            )
        piece_log_probs = (
            pc.list_flatten(log_probs).to_numpy().reshape(-1, trie.n_pieces).T.copy()
        )
        return cls(languages.to_pylist(), log_priors.to_numpy(), piece_log_probs, trie)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each row.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language in code point order. Texts are not
        truncated, duplicate rows get identical results, and other columns are ignored.
        """
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_probs)
        text = F.make_valid_utf8(text_or_empty())
        texts = docs.select(
            doc_id(), text.alias("text"), text.rlike(r"\p{L}").alias("has_letter")
        )
        predict_fn = partial(
            _predict, self.languages, self.log_priors, log_probs_bc, self.trie
        )
        return texts.mapInArrow(
            predict_fn, "doc_id bigint, lang_pred string, score double"
        )


def _read_trie(vocabulary: str | None) -> PieceTrie:
    return PieceTrie.of(read_pieces(vocabulary, "byte_bpe_multi_50k.tiktoken"))


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probs)
    totals = (
        word_counts.mapInArrow(
            partial(_run_e_step, trie, log_probs_bc),
            "language bigint, piece bigint, n double",
        )
        .groupBy("language", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    log_probs_bc.destroy()
    counts = np.zeros_like(log_probs)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, space-prefixed to match the vocabulary, and each word's text index."""
    words = Words.split(pc.utf8_lower(texts), _WORD_BYTES)
    offsets = np.append(np.stack([words.starts, words.ends], 1), len(words.data))
    tokens = to_binary_array(words.data, offsets).take(
        np.arange(0, len(offsets) - 1, 2)
    )
    tokens = tokens.dictionary_encode()
    prefixed = pc.binary_replace_slice(tokens.dictionary, 0, 0, " ")
    return pa.DictionaryArray.from_arrays(tokens.indices, prefixed), words.owners()


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_ids = pc.index_in(batch["label"], pa.array(languages, pa.string()))
        for chunk in iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
            words, text_indices = _words(batch["text"][chunk])
            table = pa.table(
                {
                    "language": language_ids[chunk].take(text_indices),
                    "word": words.cast("binary"),
                }
            )
            counts = table.group_by(["language", "word"]).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _run_e_step(
    trie: PieceTrie, log_probs: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            counts = sum(
                Lattice(language_rows["word"][chunk], trie).expected_counts(
                    log_probs.value[:, language], language_rows["n"][chunk].to_numpy()
                )
                for chunk in iter_chunk_slices(
                    language_rows["word"], _LATTICE_CELLS // 2
                )
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(piece_ids), language),
                    "piece": piece_ids,
                    "n": counts[piece_ids],
                }
            )


def _log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    words, text_indices = _words(texts)
    n_languages = log_probs.shape[1]
    word_scores = np.zeros((n_languages, len(words.dictionary)))
    for chunk in iter_chunk_slices(
        words.dictionary, _LATTICE_CELLS // min(max(n_languages, 2), 32)
    ):
        word_scores[:, chunk] = (
            Lattice(words.dictionary[chunk], trie).log_likelihoods(log_probs).T
        )
    word_ids = words.indices.to_numpy()
    return np.stack(
        [np.bincount(text_indices, row[word_ids], len(texts)) for row in word_scores], 1
    )


def _predict(
    languages: list[str],
    log_priors: np.ndarray,
    log_probs: Broadcast,
    trie: PieceTrie,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *languages])
    # A chunk needs one score per distinct word and language, so shrink it as languages increase.
    chunk_bytes = _TEXT_CHUNK_BYTES // (1 + len(languages) // 32)
    for batch in batches:
        label_ids = np.zeros(len(batch), int)
        scores = np.zeros(len(batch))
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes) if languages else ():
            log_joint = log_priors + _log_likelihoods(
                batch["text"][chunk], trie, log_probs.value
            )
            label_ids[chunk] = 1 + log_joint.argmax(axis=1)
            scores[chunk] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        columns = [
            batch["doc_id"],
            labels.take(label_ids * has_letter),
            scores * has_letter,
        ]
        yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])
